"""Groups of equal texts through an extendible-hash index, without moving texts that occur once.

1. Each text gets a 64-bit key.  Keys, ids and digests go to files in the shared checkpoint folder; this
   is the index, and a text never leaves its file for it.
2. A directory maps the leading bits of a key to a bucket.  It starts with one bucket and doubles, by one
   more bit, while a bucket's texts are too large for one task; only overfull buckets split.
3. Texts whose key occurs more than once go to the task that owns their bucket.  It puts equal keys in a
   chain and compares the texts themselves, so that a collision of keys joins nothing.

Keys that hold a large part of all copies can't be split by bits.  There are few of them by
definition; their texts are combined before they are sent.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import BROADCAST_IDS, settled

#: Bytes of text that a bucket may hold.
BUCKET_BYTES = 64 << 20
#: A key with more than this part of all copied bytes is combined before it is sent: at most 200 keys.
HOT = 200
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, LETTERS, LETTERS.lower()))


def _sized(df: DataFrame) -> DataFrame:
    """A settled table, to be broadcast if it is short."""
    df = settled(df)
    return F.broadcast(df) if df.count() <= BROADCAST_IDS else df


def place_keys(keys: DataFrame, capacity: int) -> DataFrame:
    """The bucket of every key of ``keys(key, bytes)``, named by its ``depth`` and leading bits ``prefix``.

    A bucket holds at most ``capacity`` bytes or a single key.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    depth, placed = max(0, ceil(log2(max(1, total / capacity)))), None
    while True:
        prefix = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
        keys = keys.select("key", "bytes", prefix.alias("prefix"))
        overfull = (F.sum("bytes") > capacity) & (F.count("*") > 1) & F.lit(depth < 63)
        # Each of these holds more than a bucket may, so they are few.
        split = _sized(keys.groupBy("prefix").agg(overfull.alias("overfull")).where("overfull").select("prefix"))
        fits = keys.join(split, "prefix", "left_anti").select("key", F.lit(depth).alias("depth"), "prefix")
        placed = fits if placed is None else placed.union(fits)
        if split.isEmpty():
            return placed
        keys, depth = settled(keys.join(split, "prefix", "left_semi")), depth + 1


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_BYTES, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Groups of texts that are equal but for the case of A-Z.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id, keep_id, group_size, kept, text_sha256``.  The row with the largest ``doc_id`` of a group
    stays; rows that share that id stay together.  A null text counts as empty.  A row without id stays only in a group without ids.
    ``key`` maps a text to a 64-bit number, and equal texts to equal numbers.
    """
    texts = docs.select(F.col("doc_id").cast("long"), lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    texts = texts.withColumn("key", key(F.col("text")).cast("long"))
    index = settled(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("bytes")))
    several = settled(index.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.col("bytes") + 1).alias("bytes")).where("n > 1"))
    share = (several.agg(F.sum("bytes")).first()[0] or 0) / HOT
    hot, cold = _sized(several.where(F.col("bytes") > share).select("key")), several.where(F.col("bytes") <= share)

    once = index.join(_sized(several.select("key")), "key", "left_anti").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")

    chain = Window.partitionBy("depth", "prefix", "key", "text")
    owned = texts.join(_sized(place_keys(cold, capacity)), "key").repartition("depth", "prefix")
    copies = owned.select("doc_id", F.max("doc_id").over(chain).alias("keep_id"), F.count("*").over(chain).alias("group_size"), F.sha2("text", 256).alias("text_sha256"))

    groups = texts.join(hot, "key", "left_semi").groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = _sized(groups.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    frequent = index.join(groups, ["key", "text_sha256"]).select("doc_id", "keep_id", "group_size", "text_sha256")

    return once.union(copies).union(frequent).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
