"""Small helpers that the corpus operators share: id filters with a size check, slices of texts, and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import work_dir

#: Most ids that a filter broadcasts: 16 MB of numbers.  Longer lists are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors cost no recomputation."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def filter_ids(df: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows of ``df`` whose ``column`` is in ``ids``.

    Texts stay where they are while the id list is short enough to broadcast.
    """
    ids = settled(ids.select(column).distinct())
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, column, how)


def text_slices(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches where ``column`` has held about ``size`` more bytes, so that Python holds few texts at a time.

    A text is never divided.
    """
    for batch in batches:
        held = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(held // size)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it is connected to: ``node, label``.

    Alternates two rewrites until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself.  The edge count never grows, and the number
    of passes grows with the logarithm of the longest chain.
    """
    edges = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settled(moved.union(least.select("a", "m")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select("b", "b").distinct())
