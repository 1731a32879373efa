"""Groups of equal texts against a dictionary of all texts."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, prose
from txnrisk.llm import exact_dedup as E

TEXTS = [None, "", " ", "One", "oNE", "one ", "É", "é", "ÉA", "Éa", "Straße A", "straße a", "K", "k", "K", "İ"]
TEXTS += [" ".join(prose(i % 70, 20 + i % 9)) for i in range(400)] + ["copy Of A page"] * 300 + ["x" * 300_000, "X" * 300_000]


def groups(rows):
    of = defaultdict(list)
    low = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    for i, text in rows:
        of[low(text)].append(i)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in of.items() for i in ids)


@pytest.mark.parametrize("hot, capacity, key", [
    (200, E.BUCKET_BYTES, F.xxhash64), (1, 500, F.xxhash64), (20, 2000, F.xxhash64),
    (1, 500, lambda text: F.lit(7)), (3, 500, lambda text: F.length(text) % 5)])  # keys that collide
def test_equals_plain_groups(spark, monkeypatch, hot, capacity, key):
    monkeypatch.setattr(E, "HOT", hot)
    got = sorted(map(tuple, E.exact_duplicates(documents(spark, TEXTS, extra=True), capacity, key).collect()))
    assert got == groups(enumerate(TEXTS))


def test_buckets_are_split_until_they_fit(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("key"), F.lit(10).alias("bytes")).union(spark.sql("select 5L, 9999"))
    placed = E.place_keys(keys, 700).join(keys, "key")
    assert placed.count() == 3001
    buckets = placed.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")).collect()
    assert all(b.bytes <= 700 or b.n == 1 for b in buckets) and len({b.depth for b in buckets}) > 1


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(3, "a"), (3, "A"), (2, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = sorted((r[:4] for r in E.exact_duplicates(rows).collect()), key=str)
    assert got == [(2, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True), (None, 3, 4, False), (None, None, 2, True), (None, None, 2, True)]
    assert E.exact_duplicates(documents(spark, [])).count() == 0
