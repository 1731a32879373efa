"""Groups of texts with similar spot fingerprints.

Similar sets have similar lengths, so each set meets only those of its own length partition and the next one.  Two
similar sets also share one of their rarest signatures, which picks the pairs to compare; their Jaccard similarity then
decides.  Equal fingerprints are compared once for all their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.spotsigs import length_partition, likeness
from txnrisk.llm.tables import connected_components, settled

#: Most signatures that are ordered by how many sets hold them.  All others are rarer and ordered by number.
COUNTED = 100_000


def similar_pairs(sets: DataFrame, at_least: float = 0.8) -> DataFrame:
    """``a, b, likeness`` of every pair in ``sets(id, signatures)`` that is at least so similar, once each.

    Ids and sets have to be distinct.  Empty sets are similar to no other set.
    """
    sets = settled(sets.where(F.size("signatures") > 0).select("id", "signatures", F.size("signatures").alias("n"), length_partition(F.col("signatures"), at_least).alias("part")))
    held = sets.select("id", "n", "part", F.explode("signatures").alias("signature"))
    # At most COUNTED signatures can each take more than this share of all entries.
    often = F.lit((sets.agg(F.sum("n")).first()[0] or 0) / COUNTED)
    frequent = held.groupBy("signature").agg(F.count("*").alias("held_by")).where(F.col("held_by") > F.greatest(often, F.lit(1)))
    order = Window.partitionBy("id").orderBy(F.coalesce("held_by", F.lit(0)), "signature")
    least_common = F.col("n") - F.ceil(F.col("n") * at_least - 1e-9) + 1
    rare = (held.join(F.broadcast(frequent), "signature", "left").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= least_common).select("id", "n", "part", "signature"))
    small = rare.select(F.col("id").alias("a"), F.col("n").alias("a_n"), F.explode(F.array("part", F.col("part") + 1)).alias("part"), "signature")
    large = rare.select(F.col("id").alias("b"), F.col("n").alias("b_n"), "part", "signature")
    pairs = small.join(large, ["part", "signature"]).where(
        (F.struct("a_n", "a") < F.struct("b_n", "b")) & (F.col("a_n") >= F.col("b_n") * at_least - 1e-9)).select("a", "b").distinct()
    side = lambda name: sets.select(F.col("id").alias(name), F.col("signatures").alias(f"{name}_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", likeness(F.col("a_set"), F.col("b_set")).alias("likeness"))
            .where(F.col("likeness") >= at_least - 1e-12))


def similar_texts(docs: DataFrame, signatures: str, at_least: float = 0.8) -> DataFrame:
    """``doc_id, group_id`` of every row: the smallest id that similar fingerprints lead to.

    Texts with equal fingerprints are in one group, those with empty or null ones too.  Rows without an id get the
    group of their fingerprint, or null if all its rows lack one.
    """
    docs = docs.select("doc_id", F.coalesce(F.sort_array(F.array_distinct(signatures)), F.array().cast("array<int>")).alias("signatures"))
    sets = settled(docs.groupBy("signatures").agg(F.min("doc_id").alias("id")))
    groups = connected_components(similar_pairs(sets.where("id is not null"), at_least).select("a", "b"))
    named = sets.join(groups, sets["id"] == groups["node"], "left").select("signatures", F.coalesce("label", "id").alias("group_id"))
    return docs.join(named, "signatures").select("doc_id", "group_id")
