"""Exact Jaccard join of documents on word n-grams through the signatures of parts.

Two sets whose Jaccard similarity reaches the threshold differ in at most ``k`` elements, and ``k``
follows from their sizes.  Split the domain of all shingles into more than ``k`` parts: at least one
part must then hold the same elements in both sets.  The hash of a part's elements is a signature, and
similar sets always share one.  Sizes fall into bands a factor of 1/threshold wide; a set gives its
signatures for its own band and the next, so that all sets which can be similar meet.

Documents with equal sets are one node from the start.  The nodes of a signature meet at its smallest
node.  Such a family is first screened by histograms of the sets, which bound every intersection from
above, and then compared exactly, as a matrix product over its shared shingles.  Both happen in blocks of
bounded size, and only a spanning forest of the links leaves a task.  Nothing is capped or sampled.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import connected_components, filter_ids, settled, text_slices
from txnrisk.session import ship_package

#: Odd multipliers that give each word of a shingle its own weight, and mix bits.
WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
#: Members of a family that are compared in one task.
BLOCK = 1024


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * WEIGHTS[4]
    x = (x ^ (x >> np.uint64(33))) * WEIGHTS[5]
    return x ^ (x >> np.uint64(33))


def shingle_set(text: bytes | None, n: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``n``-word shingles of a UTF-8 text.

    A-Z are lower-cased and words end at ASCII white space.  Fewer than ``n`` words form one shingle.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    if not width:
        return hashes
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found += hashes[i:len(words) - width + 1 + i] * (WEIGHTS[i % 8] + np.uint64(2 * (i // 8)))
    return np.unique(_mix(found))


@lru_cache(maxsize=None)
def _band_plan(band: int, percent: int) -> tuple[int, int]:
    """For sets of a band and the one below: the most elements that two similar sets differ in, and
    the number of parts.  There are so many parts that hardly any set fills only ``k`` of them."""
    grow = 100 / percent
    largest, smallest = math.floor(grow ** (band + 1)), max(1, math.ceil(grow ** (band - 1)))
    k = 2 * largest * (100 - percent) // (100 + percent)
    parts = k + 1
    while k and parts < 4 * k + 8:
        empty = math.exp(-smallest / parts)
        spread = math.sqrt(parts * empty * max(0.0, 1 - (1 + smallest / parts) * empty))
        if parts * (1 - empty) - 3 * spread > k:
            break
        parts += 1
    return k, parts


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The part signatures of a shingle set; sets with the wanted similarity share at least one."""
    own = int(math.log(len(shingles)) / math.log(100 / percent))
    content, top = _mix(shingles + WEIGHTS[6]), shingles >> np.uint64(32)
    found = []
    for band in (own, own + 1):
        k, parts = _band_plan(band, percent)
        part = (top * np.uint64(parts)) >> np.uint64(32)  # ascending, as the shingles are sorted
        start = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        found.append(_mix(np.add.reduceat(content, start) + part[start] * WEIGHTS[0] + np.array([band], np.uint64) * WEIGHTS[1]))
        if len(start) <= k:  # the parts that agree may all be empty: such rare sets meet here
            found.append(_mix(np.array([band], np.uint64) * WEIGHTS[2]))
    return np.concatenate(found)


def _node(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


def _sizes(n: int):
    def run(batches):
        for batch in text_slices(batches, 1):
            sets = [shingle_set(t.as_py(), n) for t in batch.column(1)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([_node(s) if len(s) else None for s in sets], pa.int64())})
    return run


def _signature_rows(n: int, percent: int):
    def run(batches):
        for batch in text_slices(batches, 0):
            sets = [s for s in (shingle_set(t.as_py(), n) for t in batch.column(0)) if len(s)]
            if not sets:
                continue
            found = [signatures(s, percent) for s in sets]
            nodes = np.repeat(np.array([_node(s) for s in sets], np.int64), [len(x) for x in found])
            yield pa.RecordBatch.from_pydict({"signature": pa.array(np.concatenate(found).view(np.int64)), "node": pa.array(nodes)})
    return run


def histogram(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each of 2^b equal ranges of the hash, two to four on average."""
    bits = max(3, int(len(shingles) / 2).bit_length() - 1)
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)


def _histogram_rows(n: int):
    def run(batches):
        for batch in text_slices(batches, 0):
            sets = [s for s in (shingle_set(t.as_py(), n) for t in batch.column(0)) if len(s)]
            yield pa.RecordBatch.from_pydict({
                "node": pa.array([_node(s) for s in sets], pa.int64()),
                "bins": pa.array([histogram(s).astype(np.uint8).tobytes() if len(s) < 1 << 20 else b"" for s in sets], pa.binary()),
                "size": pa.array([len(s) for s in sets], pa.int64())})
    return run


def may_be_similar(sizes: np.ndarray, bins: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have a partner that their histograms do not rule out.

    An empty histogram rules out nothing: its set stays, and so do all sets of a size that can be similar to it.
    """
    width = np.array([len(b) for b in bins])
    keep = width == 0
    for size in np.unique(sizes[width == 0]):
        keep |= (100 * sizes >= percent * size) & (percent * sizes <= 100 * size)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero((width == w) | (width == 2 * w))
        rows = rows[np.argsort(sizes[rows], kind="stable")]
        table = np.array([bins[i] if len(bins[i]) == w else bins[i].reshape(-1, 2).sum(1) for i in rows], np.uint16)
        size = sizes[rows]
        ends = np.searchsorted(size, size * 100 // percent, "right")
        for i, end in enumerate(ends):
            common = np.minimum(table[i], table[i + 1:end]).sum(1, dtype=np.int64)
            near = np.flatnonzero(100 * common >= percent * (size[i] + size[i + 1:end] - common))
            if len(near):
                keep[rows[i]] = True
                keep[rows[i + 1 + near]] = True
    return keep


def _screen(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.select(["node", "family", "i", "j", "size", "bins"])
        bins = [np.frombuffer(b, np.uint8) for b in table["bins"].to_pylist()]
        return table.filter(pa.array(may_be_similar(table["size"].to_numpy(), bins, percent))).select(["node", "family", "i", "j"])
    return run


def _set_rows(n: int):
    def run(batches):
        for batch in text_slices(batches, 0):
            sets = [s for s in (shingle_set(t.as_py(), n) for t in batch.column(0)) if len(s)]
            yield pa.RecordBatch.from_pydict({
                "node": pa.array([_node(s) for s in sets], pa.int64()),
                "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})
    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets reach the similarity, from exact intersection sizes."""
    sizes = np.array([len(s) for s in sets], np.int64)
    shingle, at = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(at, minlength=len(shingle)) > 1
    number = np.cumsum(shared) - 1
    row, at = row[shared[at]], number[at[shared[at]]]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(at, (low, low + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[a:b], at[a:b] - low] = 1
        common += holds @ holds.T
    both = sizes[:, None] + sizes[None, :] - common
    return 100 * common >= percent * both


def _forest(linked: np.ndarray):
    """Links that connect what ``linked`` connects, one fewer than members for each group."""
    left = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if left[root]:
            left[root] = False
            edge = [root]
            while edge:
                a = edge.pop()
                for b in np.flatnonzero(linked[a] & left):
                    left[b] = False
                    edge.append(b)
                    yield a, b


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        nodes, first = np.unique(nodes, return_index=True)
        values = table["shingles"].combine_chunks()
        flat, ends = values.flatten().to_numpy().view(np.uint64), values.offsets.to_numpy()
        ends = ends - ends[0]
        links = list(_forest(similar_pairs([flat[ends[i]:ends[i + 1]] for i in first], percent)))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})
    return run


def jaccard_components(docs: DataFrame, percent: int = 80, n: int = 5) -> DataFrame:
    """Group documents connected by links of Jaccard similarity ``percent``/100 or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row,
    repeats included: ``doc_id, n_shingles, component_id``, the component being named by its smallest
    ``doc_id``.  A null text counts as empty; texts without words link with nothing and keep their own
    id.  Rows without ``doc_id`` link with nothing and have no component.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    rows = settled(docs.mapInArrow(_sizes(n), "doc_id long, n_shingles long, node long"))
    first = rows.where("node is not null and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    copies = rows.join(first, "node").where("doc_id <> first").select("doc_id")
    once = filter_ids(docs, copies.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_anti"), "doc_id", "left_anti")

    signed = once.where("doc_id is not null").select("text").mapInArrow(_signature_rows(n, percent), "signature long, node long")
    meeting = Window.partitionBy("signature").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    met = settled(signed.select("node", F.first("node").over(meeting).alias("family")).where("node <> family").distinct())
    family = met.union(met.select(F.col("family").alias("node"), "family").distinct())

    def of_nodes(nodes: DataFrame, rows_of, schema: str) -> DataFrame:
        ids = first.join(nodes.select("node").distinct(), "node", "left_semi").select(F.col("first").alias("doc_id"))
        return filter_ids(docs, ids, "doc_id", "left_semi").select("text").mapInArrow(rows_of, schema)

    blocks = family.groupBy("family").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (family.join(blocks, "family").withColumn("own", own).withColumn("other", other)
             .select("node", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    bins = of_nodes(family, _histogram_rows(n), "node long, bins binary, size long").dropDuplicates(["node"])
    tasks = settled(tasks.join(bins, "node").groupBy("family", "i", "j").applyInArrow(_screen(percent), "node long, family long, i int, j int"))
    sets = of_nodes(tasks, _set_rows(n), "node long, shingles array<long>")
    links = tasks.join(sets, "node").groupBy("family", "i", "j").applyInArrow(_compare(percent), "a long, b long")

    named = first.join(connected_components(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = named.groupBy("label").agg(F.min("first").alias("least"))
    component = named.join(least, "label").select("node", "least")
    return (rows.join(component, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id")))
