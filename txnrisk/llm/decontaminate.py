"""Find benchmark items inside documents.

1. Every five-word shingle of a document that also occurs in an item proposes a window: the item's
   length, laid so that the two shingles coincide.  A window without a shared shingle has similarity 0.
2. Windows and items get a 64-bit SimHash of their words.  The bits are cut into one block more than the
   Hamming radius, so any two fingerprints within the radius agree on a whole block; a window meets the
   items that proposed it through these blocks.
3. What lies within the radius is verified: Jaccard similarity of the shingles, weighted by how often each
   occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import BROADCAST_IDS, filter_ids, settled

N = 5


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(of: str) -> Column:
    """Hashes of all shingles of a word array, in order; fewer than five words form one shingle."""
    some = F.sequence(F.lit(0), F.greatest(F.size(of) - N, F.lit(0)))
    return F.when(F.size(of) > 0, F.transform(some, lambda i: F.xxhash64(*[F.get(of, i + j) for j in range(N)])))


def simhash(of: str) -> Column:
    """64-bit SimHash of a word array: each bit is the majority among the words' hashes."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
            IF(2 * aggregate(transform({of}, w -> xxhash64(w)), 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size({of}), 1L, 0L), b))""")


def hamming_blocks(fingerprint: str, radius: int) -> Column:
    """The block values of a fingerprint: of ``radius`` + 1 blocks, close fingerprints share one."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.expr(f"shiftrightunsigned({fingerprint}, {a}) & {(1 << (b - a)) - 1}L").alias("value"))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def weighted_similarity(a: str, b: str) -> Column:
    """Sum of the smaller over sum of the larger counts of every shingle in two arrays."""
    count = lambda of, s: F.size(F.filter(of, lambda x: x == s))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s)))
    return common / (F.size(a) + F.size(b) - common)


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 20) -> DataFrame:
    """Documents that contain an item of ``items(item_id, text)``: ``doc_id, item_id, start, n_words,
    distance, similarity``, one row per document and item with its most similar window.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Case and punctuation do not count.
    Null and empty texts contain nothing, and rows without an id are not searched.  Repeated documents
    give one row.  An item of fewer than five words is found only as the whole text of a document.
    """
    items = items.where("item_id is not null").select("item_id", words(F.col("text")).alias("item")).where(F.size("item") > 0).distinct()
    items = settled(items.select("item_id", F.size("item").alias("n_words"), simhash("item").alias("item_print"), shingles("item").alias("item_shingles")))
    docs = docs.where("doc_id is not null").select("doc_id", words(F.col("text")).alias("words"))

    seeds = items.select("item_id", "n_words", F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    seeds = F.broadcast(seeds) if seeds.count() <= BROADCAST_IDS else seeds
    found = docs.select("doc_id", F.posexplode(shingles("words")).alias("place", "shingle")).join(seeds, "shingle")
    windows = settled(found.select("doc_id", "item_id", "n_words", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start")).distinct())

    texts = filter_ids(docs, windows, "doc_id", "left_semi")
    windows = (windows.join(texts, "doc_id").withColumn("window", F.slice("words", F.col("start") + 1, F.col("n_words")))
               .select("doc_id", "item_id", "start", "n_words", "window")
               .select("doc_id", "item_id", "start", "n_words", simhash("window").alias("print"), shingles("window").alias("shingles")))
    index = items.select("item_id", "item_print", F.explode(hamming_blocks("item_print", radius)).alias("at")).select("item_id", "item_print", "at.*")
    index = F.broadcast(index) if index.count() <= BROADCAST_IDS else index
    met = (windows.withColumn("at", F.explode(hamming_blocks("print", radius))).select("*", "at.*").join(index, ["item_id", "block", "value"])
           .withColumn("difference", F.col("print").bitwiseXOR(F.col("item_print"))).withColumn("distance", F.bit_count("difference")))
    # Close fingerprints agree in many blocks; the first of them stands for the pair.
    first = F.array_position(F.transform(hamming_blocks("difference", radius), lambda part: part["value"]), F.lit(0).cast("long")) - 1
    near = met.where((F.col("distance") <= radius) & (F.col("block") == first)).join(items.select("item_id", "item_print", "item_shingles"), ["item_id", "item_print"])
    close = near.withColumn("similarity", weighted_similarity("shingles", "item_shingles")).where(F.col("similarity") >= similarity)
    best = close.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("distance"), -F.col("start"), "n_words", "start", "distance")).alias("best"))
    return best.select("doc_id", "item_id", "best.start", "best.n_words", "best.distance", "best.similarity")
