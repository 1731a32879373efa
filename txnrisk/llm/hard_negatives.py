"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of whole numbers.  All rows are packed into an R-tree by sorting and tiling:

1. Spark deals the rows out by ranges of their first coordinate, and each range by its second one.
   Every part becomes a tile of bounded size, written to the shared checkpoint folder.
2. Inside a tile the rows are cut along one coordinate after another into pages.  Pages and groups of
   pages have bounding boxes, from which follow the least and the largest inner product with an anchor.
3. Blocks of anchors meet every tile.  A queue opens the box with the largest possible score first, and
   leaves out boxes outside of the wanted scores or strictly below the k-th score found so far.

The best rows of all tiles are merged.  The search runs twice: for the positives of each anchor, and
then for the negatives in the range of scores that each positive sets.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import ceil, inf, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import settled
from txnrisk.session import ship_package

TILE, PAGE, FANOUT, ANCHORS = 4096, 256, 8, 256
#: Doubles hold sums of whole numbers exactly up to here; larger ones are added as Python integers.
EXACT = 2.0 ** 53
LONG = 2 ** 63 - 1


def sort_tile(rows: np.ndarray, page: int) -> list[np.ndarray]:
    """Cut rows into pages along their widest coordinates; returns the row numbers of each page."""
    pages = max(1, -(-len(rows) // page))
    axes = np.argsort(-np.ptp(rows, axis=0), kind="stable")[:ceil(log2(pages))] if rows.size else []

    def cut(some, axes):
        pages = -(-len(some) // page)
        if pages <= 1 or not len(axes):
            return [some]
        size = page * ceil(pages / ceil(pages ** (1 / len(axes)) - 1e-9))
        some = some[np.argsort(rows[some, axes[0]], kind="stable")]
        return [p for a in range(0, len(some), size) for p in cut(some[a:a + size], axes[1:])]
    return cut(np.arange(len(rows)), axes)


class Tree:
    """An R-tree over one tile: ``boxes`` lists leaves first, and ``children`` the boxes inside the others."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, page: int = PAGE):
        pages = sort_tile(rows, page)
        self.leaves = [(ids[p], labels[p], rows[p]) for p in pages]
        low, high = [rows[p].min(0) for p in pages], [rows[p].max(0) for p in pages]
        self.children, level = {}, list(range(len(pages)))
        while len(level) > 1:
            above = []
            for a in range(0, len(level), FANOUT):
                inside = level[a:a + FANOUT]
                above.append(len(low))
                self.children[len(low)] = inside
                low.append(np.min([low[i] for i in inside], 0))
                high.append(np.max([high[i] for i in inside], 0))
            level = above
        self.low, self.high = np.array(low), np.array(high)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product of each anchor with any point of each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def search(self, anchor, least, largest, accept, windows, k: int) -> list[list[tuple]]:
        """The ``k`` best ``(-score, id)`` of the rows that ``accept(ids, labels)`` takes, for each window of scores."""
        best = [[] for _ in windows]
        floors = [low for low, _ in windows]
        root = len(self.low) - 1
        queue = [(-largest[root], root)]
        while queue:
            top, box = heappop(queue)
            if -top < min(floors):
                break
            if not any(least[box] <= high and -top >= floor for floor, (_, high) in zip(floors, windows)):
                continue
            if box in self.children:
                for inside in self.children[box]:
                    heappush(queue, (-largest[inside], inside))
                continue
            ids, labels, rows = self.leaves[box]
            scores = rows @ anchor
            on = np.flatnonzero((scores >= min(floors)) & accept(ids, labels))
            new = list(zip((-scores[on]).tolist(), ids[on].tolist()))
            for i, (low, high) in enumerate(windows):
                better = [x for x in new if floors[i] <= -x[0] <= high]
                if better:
                    best[i] = sorted(best[i] + better)[:k]
                    if len(best[i]) == k:
                        floors[i] = max(low, -best[i][-1][0])
        return best


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Lists of numbers as rows; shorter lists are filled up with zeros."""
    ends = column.offsets.to_numpy()
    sizes = np.diff(ends)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _tiles(batches):
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    ids, labels, rows = table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"].combine_chunks())
    once = np.unique(np.column_stack([ids, labels, rows]), axis=0, return_index=True)[1]
    parts = np.array_split(once, -(-len(once) // TILE))
    for part in parts:
        yield pa.RecordBatch.from_pydict({
            "ids": pa.array([ids[part].tobytes()]), "labels": pa.array([labels[part].tobytes()]),
            "width": pa.array([rows.shape[1]], pa.int32()), "vectors": pa.array([rows[part].tobytes()])})


def _widen(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def _search_tiles(k: int, low: int, high: int):
    """Search each (tile, block of anchors).  ``positives`` set score windows; without them the anchor's own label is searched."""
    def run(batches):
        integers = np.frompyfunc(int, 1, 1)
        for batch in batches:
            for t, block in zip(batch.select(["ids", "labels", "width", "vectors"]).to_pylist(), batch.column("anchors")):
                ids, labels = np.frombuffer(t["ids"], np.int64), np.frombuffer(t["labels"], np.int64)
                rows = np.frombuffer(t["vectors"]).reshape(len(ids), t["width"])
                block = block.values
                anchors = _matrix(block.field("vector"))
                width = max(rows.shape[1], anchors.shape[1], 1)
                rows, anchors = _widen(rows, width), _widen(anchors, width)
                if np.abs(rows).max() * np.abs(anchors).sum(1).max() >= EXACT:
                    rows, anchors = integers(rows), integers(anchors)
                tree = Tree(ids, labels, rows)
                out = []
                least, largest = tree.intervals(anchors)
                for i, (own, label, positives) in enumerate(zip(*[block.field(c).to_pylist() for c in ("vec_id", "label", "positives")])):
                    if positives is None:
                        windows, accept = [(-inf, inf)], lambda ids, labels: (labels == label) & (ids != own)
                    else:
                        windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
                        accept = lambda ids, labels: labels != label
                    for p, best in zip(positives or [{"vec_id": None}], tree.search(anchors[i], least[i], largest[i], accept, windows, k)):
                        out += [(own, p["vec_id"], found, max(-LONG, min(LONG, int(-score)))) for score, found in best]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 4,
                                                 ["anchor_id", "positive_id", "found_id", "score"])
    return run


def _search(tiles: DataFrame, lanes: int, anchors: DataFrame, k: int, low: int = 0, high: int = 0) -> DataFrame:
    """The ``k`` best rows of all tiles for each anchor, or for each of its positives, with their ``rank``."""
    blocks = max(1, anchors.count() // ANCHORS)
    dealt = (anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("vec_id", "label", "vector", "positives")).alias("anchors"))
             .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))))
    # Every lane of tiles receives all anchors in blocks; a fixed number of parts keeps small lanes apart.
    met = tiles.repartition(2 * lanes, "lane").join(dealt.repartition(2 * lanes, "lane"), "lane")
    found = met.select("ids", "labels", "width", "vectors", "anchors").mapInArrow(
        _search_tiles(k, low, high), "anchor_id long, positive_id long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Components become
    ``floor(scale * x)``.  The positives of an anchor are the ``positives`` other rows of its label with the
    highest scores, ties by smaller ``vec_id``.  For each, the ``negatives`` best rows of other labels are
    returned whose score is at least ``low`` and at most ``high`` percent of the positive's: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without id or label, without embedding, or with a null, infinite or undefined component take no part.
    Shorter embeddings count as if they ended with zeros.  Exact repeats of a row count once; of anchors with the
    same id, the one with the largest label and vector counts.  Scores beyond 64 bits are cut to the largest number.
    """
    ship_package(rows.sparkSession)
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(inf)))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("vector"), "is_anchor")

    n_tiles = max(1, ceil(rows.count() / TILE))
    lanes = min(n_tiles, 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Rows that are equal in a coordinate are dealt out by a hash of their id, so that many copies fill several tiles.
    spread = F.xxhash64("vec_id")
    slabs = rows.repartitionByRange(ceil(n_tiles ** 0.5), F.get("vector", F.lit(0)), spread).withColumn("slab", F.spark_partition_id())
    dealt = slabs.repartitionByRange(n_tiles, "slab", F.get("vector", F.lit(1)), spread).select("vec_id", "label", "vector")
    tiles = settled(dealt.mapInArrow(_tiles, "ids binary, labels binary, width int, vectors binary").withColumn("lane", F.spark_partition_id() % lanes))

    anchors = settled(rows.where("is_anchor").groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    near = settled(_search(tiles, lanes, anchors.withColumn("positives", F.lit(None).cast("array<struct<vec_id:long,score:long>>")), positives))
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("vec_id"), "score")).alias("positives"))
    hard = _search(tiles, lanes, anchors.join(wanted, "vec_id"), negatives, low, high)
    scores = near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
