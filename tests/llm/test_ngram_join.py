"""The signature join finds every link that comparing all pairs finds."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.rows import documents, prose
from txnrisk.llm import ngram_join as J


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(words, share, seed):
    r = random.Random(seed)
    return [w if r.random() > share else w + "x" for w in words]


def components(texts):
    sets = [shingles(t) for t in texts]
    name = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and name[a] != name[b]:
            low, high = sorted((name[a], name[b]))
            name = [low if n == high else n for n in name]
    return [(len(s), n) for s, n in zip(sets, name)]


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(J, "BLOCK", 40)  # so that families take several blocks
    base = prose(1, 150)
    texts = [None, "", " \n", "one", "ONE", "one two three four", "one two three four five", "A b\tc d e f", "a b c d e f"]
    texts += [" ".join(edited(base, share, i)) for i, share in enumerate([0, 0.005, 0.01, 0.02, 0.03] * 40)]
    texts += [" ".join(prose(i, n)) for i, n in enumerate(range(5, 60))] + [" ".join(prose(i, n)[:-1] + ["end"]) for i, n in enumerate(range(5, 60))]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.jaccard_components(documents(spark, texts, extra=True)).collect()}
    assert [got[i] for i in range(len(texts))] == components(texts)


@pytest.mark.parametrize("size", [1, 2, 5, 9, 14, 30, 77, 400, 3000])
def test_similar_sets_share_a_signature(size):
    r = np.random.default_rng(size)
    for _ in range(60):
        a = np.unique(r.integers(0, 1 << 64, size, np.uint64))
        drop = int(size * 0.2)  # the smallest subset that still reaches 0.8
        b = np.sort(r.permutation(a)[drop:])
        assert set(J.signatures(a, 80).tolist()) & set(J.signatures(b, 80).tolist())


def test_rows_without_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (9, "a b c d e")], "doc_id long, text string")
    assert sorted(map(tuple, J.jaccard_components(rows).collect()), key=str) == [(7, 1, 7), (7, 1, 7), (9, 1, 7), (None, 1, None)]
    assert J.jaccard_components(documents(spark, [])).count() == 0


def test_sets_without_histogram_keep_their_partners():
    sizes = np.array([1000, 900, 800, 799, 1250, 1251])
    r = np.random.default_rng(1)
    bins = [np.zeros(0, np.uint8), *(J.histogram(np.unique(r.integers(0, 1 << 64, n, np.uint64)) >> np.uint64(i)).astype(np.uint8) for i, n in enumerate(sizes[1:]))]
    alone = J.may_be_similar(sizes[1:], bins[1:], 80)
    assert not alone.any()
    assert J.may_be_similar(sizes, bins, 80).tolist() == [True, True, True, False, True, False]
