"""Token ids and decoded texts equal those of the tokenizers library."""

import hashlib

from tokenizers import Tokenizer

from tests.llm.rows import documents, prose
from txnrisk.llm import bpe
from txnrisk.llm.jobs import tokenizer_json

# Made up for the test: white space of all kinds, special tokens, broken words and other scripts.
ODD = [None, "", " ", " a b", " a", "  a", "a  b", "a \n b\n\n  c ", "x\u00a0 y \u00a0z", "tab\t\tend\t", "it's  we'll 12 345", "<|endoftext|> a<|endoftext|>b",
       "日本語 テキスト", "é e\u0301 🙂🙂 👩‍👩‍👧", "\x1f \x1fa", "a\u3000 b", "\r\n x \r\n", "word " * 3000]


def test_equals_whole_text_encoding(spark, monkeypatch):
    monkeypatch.setattr(bpe, "FULL_BLOCK", 2000)
    texts = [*ODD, *(" ".join(prose(i, 80)) for i in range(20)), "same", "same"]
    model = Tokenizer.from_str(tokenizer_json())
    got = {r.doc_id: r for r in bpe.encode_decode(documents(spark, texts, extra=True), tokenizer_json()).collect()}
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert (got[i].token_ids, got[i].n_tokens) == (ids, len(ids)), repr(text)
        assert got[i].decoded == model.decode(ids, skip_special_tokens=False) == (text or "")


def test_digests(spark, monkeypatch):
    monkeypatch.setattr(bpe, "DIGEST_BLOCK", 2000)
    texts, model = [*ODD, *(" ".join(prose(i, 80)) for i in range(20))], Tokenizer.from_str(tokenizer_json())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in bpe.encode_decode(documents(spark, texts), tokenizer_json(), digests=True).collect()}
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), sha(",".join(map(str, ids))), sha(text or "")), repr(text)


def test_no_rows(spark):
    assert bpe.encode_decode(documents(spark, []), tokenizer_json()).count() == 0
