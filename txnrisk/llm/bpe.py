"""Byte-pair encoding and decoding through a distinct-word table.

Most words of a corpus repeat, so a text is cut into words, every distinct word is encoded once, and
the token ids are joined back to the word's positions:

1. Documents are read in blocks.  A block numbers its own distinct words and keeps each document as
   an array of word numbers.
2. The blocks' words are shuffled by word hash.  All copies of a word meet in one task, which runs the
   tokenizer on it once and returns its ids to each block that uses it.
3. Every block joins the ids to its documents by word number, and decodes through an id-to-piece table.

A word is cut off before each space that a visible character follows.  Byte-level tokenizers start a
new piece there in any case, so the ids equal those of encoding the whole text at once.

The documents are read twice, in the same blocks; give a table read from files.  Blocks are named by
their content, and a block whose words are missing stops the job.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import ship_package

WORD_START = re.compile(r"(?= \S)")
#: Characters of text after which a block of documents ends.  Whole results take more room than digests.
DIGEST_BLOCK, FULL_BLOCK = 12_000_000, 3_000_000


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable letter: visible Latin-1 characters
    stand for themselves, all other bytes for the letters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_pieces(tokenizer_json: str) -> dict[int, bytes]:
    """The bytes that each token id stands for."""
    from tokenizers import Tokenizer

    byte_of = _byte_of_letter()
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
    return {i: bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
            for piece, i in vocabulary.items()}


def _pack(numbers: np.ndarray) -> bytes:
    """Word numbers, compressed by byte plane: the high bytes are mostly zero."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _pack_texts(texts: list[str]) -> tuple[bytes, bytes]:
    """Lengths and joined letters of many short texts; an array column would take twice the room."""
    return _pack(np.fromiter(map(len, texts), np.uint32, len(texts))), zlib.compress("".join(texts).encode(), 1)


def _unpack_texts(lengths: bytes, letters: bytes) -> list[str]:
    joined, ends = zlib.decompress(letters).decode(), np.cumsum(_unpack(lengths)).tolist()
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def split_words(text: str) -> list[str]:
    """The words of a text, which joined give the text again."""
    return [word for word in WORD_START.split(text) if word]


def _blocks(batches, size: int):
    """Cut documents into blocks: (name, document ids, word-number arrays, distinct words)."""
    def fresh():
        return [], [], defaultdict(count().__next__), xxhash.xxh3_64()

    ids, rows, words, name = fresh()
    chars = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            name.update(text.encode())
            name.update(b"\0")
            ids.append(doc_id.as_py())
            parts = split_words(text)
            rows.append(np.fromiter(map(words.__getitem__, parts), np.uint32, len(parts)))
            chars += len(text)
            if chars >= size:
                yield name.intdigest() >> 1, ids, rows, list(words)
                ids, rows, words, name = fresh()
                chars = 0
    if ids:
        yield name.intdigest() >> 1, ids, rows, list(words)


def _documents(size: int):
    def run(batches):
        for name, ids, rows, _ in _blocks(batches, size):
            for at in range(0, len(ids), 512):
                some = ids[at:at + 512]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([name] * len(some), pa.int64()), "doc_id": pa.array(some, pa.int64()),
                    "numbers": pa.array([_pack(r) for r in rows[at:at + 512]], pa.binary())})
    return run


def _words(buckets: int, size: int):
    def run(batches):
        for name, _, _, words in _blocks(batches, size):
            numbers, texts = [[] for _ in range(buckets)], [[] for _ in range(buckets)]
            for i, word in enumerate(words):
                b = zlib.crc32(word.encode()) % buckets
                numbers[b].append(i)
                texts[b].append(word)
            for b in range(buckets):
                if texts[b]:
                    lengths, letters = _pack_texts(texts[b])
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([name], pa.int64()), "bucket": pa.array([b], pa.int32()),
                        "numbers": pa.array([_pack(np.array(numbers[b]))], pa.binary()),
                        "lengths": pa.array([lengths], pa.binary()), "letters": pa.array([letters], pa.binary())})
    return run


def _encode(tokenizer_json):
    def run(batches):
        # A task has one core; threads of the tokenizer would only hold memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer, known = Tokenizer.from_str(tokenizer_json.value), {}
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for row in batch.to_pylist():
                words = _unpack_texts(row["lengths"], row["letters"])
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 1000):
                    some = new[at:at + 1000]
                    for word, found in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                        known[word] = ",".join(map(str, found.ids))
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([row["block"]], pa.int64()), "numbers": pa.array([row["numbers"]], pa.binary()),
                    "ids": pa.array([zlib.compress(";".join([known[w] for w in words]).encode(), 1)], pa.binary())})
    return run


def _join_back(pieces):
    def run(documents: pa.Table, words: pa.Table) -> pa.Table:
        piece = pieces.value
        table: dict[int, str] = {}
        for numbers, ids in zip(words["numbers"], words["ids"]):
            table.update(zip(_unpack(numbers.as_py()).tolist(), zlib.decompress(ids.as_py()).decode().split(";")))
        decoded = {n: b"".join([piece[int(i)] for i in ids.split(",")]) for n, ids in table.items()}
        out = {"doc_id": documents["doc_id"], "n_tokens": [], "ids": [], "text": []}
        for packed in documents["numbers"]:
            numbers = _unpack(packed.as_py()).tolist()
            ids = ",".join([table[n] for n in numbers])
            out["n_tokens"].append(ids.count(",") + 1 if ids else 0)
            out["ids"].append(ids)
            out["text"].append(b"".join([decoded[n] for n in numbers]).decode("utf-8", "replace"))
        return out
    return run


def _digests(join):
    def run(documents: pa.Table, words: pa.Table) -> pa.Table:
        found = join(documents, words)
        sha = lambda texts: pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())
        return pa.table({"doc_id": found["doc_id"], "n_tokens": pa.array(found["n_tokens"], pa.int64()),
                         "ids_sha256": sha(found["ids"]), "decoded_sha256": sha(found["text"])})
    return run


def _full(join):
    def run(documents: pa.Table, words: pa.Table) -> pa.Table:
        found = join(documents, words)
        ids = [np.array(x.split(",") if x else [], np.int32) for x in found["ids"]]
        return pa.table({"doc_id": found["doc_id"], "n_tokens": pa.array(found["n_tokens"], pa.int64()),
                         "token_ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(found["text"], pa.string())})
    return run


def encode_decode(docs: DataFrame, tokenizer_json: str, digests: bool = False) -> DataFrame:
    """Token ids and decoded text of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer_json`` is the content
    of a byte-level BPE file of the tokenizers library.  Returns one row per input row, repeats
    included: ``doc_id, n_tokens, token_ids, decoded``, or with ``digests`` the SHA-256 of the
    comma-joined ids and of the decoded text instead of both.  A null text counts as empty and has no
    tokens; a null ``doc_id`` is kept.  Strings of special tokens in a text become those tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    size = DIGEST_BLOCK if digests else FULL_BLOCK
    model = spark.sparkContext.broadcast(tokenizer_json)
    pieces = spark.sparkContext.broadcast(token_pieces(tokenizer_json))
    documents = docs.mapInArrow(_documents(size), "block long, doc_id long, numbers binary")
    words = (docs.mapInArrow(_words(buckets, size), "block long, bucket int, numbers binary, lengths binary, letters binary")
             .repartition("bucket").mapInArrow(_encode(model), "block long, numbers binary, ids binary"))
    join = _join_back(pieces)
    both = documents.groupBy("block").cogroup(words.groupBy("block"))
    if digests:
        return both.applyInArrow(_digests(join), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return both.applyInArrow(_full(join), "doc_id long, n_tokens long, token_ids array<int>, decoded string")
