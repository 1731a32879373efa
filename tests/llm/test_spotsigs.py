"""Spot signatures against a plain Python version."""

import re
import zlib

from pyspark.sql import functions as F

from tests.llm.rows import documents, prose
from txnrisk.llm.spotsigs import ANCHORS, SKIPPED, likeness, length_partition, spot_signatures


def chains(text):
    words = re.findall(r"[^\W_]+", text.lower())
    content = [w for w in words if w not in ANCHORS + SKIPPED]
    before, found = 0, set()
    for w in words:
        if w in ANCHORS and before < len(content):
            found.add((w, *content[before:before + 3]))
        before += w not in ANCHORS + SKIPPED
    return found | {tuple(content[i:i + 3]) for i, w in enumerate(content[:-2] or content[:1]) if i == 0 or zlib.crc32(w.encode()) % 4 == 0}


def test_signatures_and_likeness(spark):
    a = " the ".join(" ".join(prose(i, 4)) for i in range(30))
    texts = [a, a.replace("the", "The,"), a[:len(a) // 2], "The cat is in the house of a king", "no anchors here", "?!", "", None]
    rows = spot_signatures(documents(spark, texts), "text", "s").orderBy("doc_id").collect()
    assert [len(r.s) for r in rows] == [len(chains(t)) for t in texts[:4]] + [1, 1, 0, 0]
    assert rows[0].s == rows[1].s == sorted(rows[0].s)
    pairs = spark.createDataFrame([(rows[i].s, rows[j].s) for i, j in ((0, 1), (0, 2), (0, 3), (6, 7), (0, 6))], "a array<int>, b array<int>")
    got = pairs.select(likeness(F.col("a"), F.col("b")).alias("x"), likeness(F.col("a"), F.col("b"), 0.8).alias("y"),
                       (length_partition(F.col("a")) - length_partition(F.col("b"))).alias("apart")).collect()
    one, two = chains(texts[0]), chains(texts[2])
    assert [r.x for r in got] == [1.0, len(one & two) / len(one | two), 0.0, 1.0, 0.0]
    assert [r.y for r in got] == [1.0, 0.0, 0.0, 1.0, 0.0] and abs(got[1].apart) > 1


def test_near_copies_without_anchors(spark):
    words = [w for w in prose(7, 300) if w not in ANCHORS + SKIPPED]
    changed, stray = [*words[:100], "changed", *words[101:]], [*words[:100], "the", *words[100:]]
    texts = [" ".join(w) for w in (words, changed, stray, prose(8, 300))] + ["and or of to in on", "and or of to in with"]
    s = [r.s for r in spot_signatures(documents(spark, texts), "text", "s").orderBy("doc_id").collect()]
    pairs = spark.createDataFrame([(s[0], s[1]), (s[0], s[2]), (s[0], s[3]), (s[4], s[5])], "a array<int>, b array<int>")
    one, other, unlike, common = [r.x for r in pairs.select(likeness(F.col("a"), F.col("b")).alias("x")).collect()]
    assert one > 0.95 and other > 0.95 and unlike == 0 and common == 0.6


def test_likeness_has_no_jump(spark):
    """Ten anchors among 319 to 321 content words: texts that differ by a word are always alike."""
    words = [w for w in prose(11, 400) if w not in ANCHORS + SKIPPED]
    texts = []
    for n in (319, 320, 321):
        text = words[:n]
        for i in range(10):
            text.insert(i * 30, "the")
        texts.append(" ".join(text))
    s = [r.s for r in spot_signatures(documents(spark, texts), "text", "s").orderBy("doc_id").collect()]
    got = spark.createDataFrame([(s[0], s[1]), (s[1], s[2]), (s[0], s[2])], "a array<int>, b array<int>").select(likeness(F.col("a"), F.col("b")).alias("x"))
    assert min(r.x for r in got.collect()) > 0.9
