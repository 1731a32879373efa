"""Stretches of a text in which the same words come round again and again, and the text without the repeats.

Words that equal the word ``p`` places before them lie on diagonal ``p`` of the table that compares the
text with itself.  A run of period ``p`` is a long enough match on that diagonal: it is emitted where the
match ends.  The table is kept sparse in two ways:

* Match lengths grow by doubling.  A word stays active at length ``c`` only while the ``c`` words up to it
  occur elsewhere in the text, so ordinary prose drops out after a few steps.
* A diagonal ``p`` is read at the length ``c`` with ``p <= c < 2 p``.  There the nearest earlier
  occurrence of the ``c`` words lies exactly one smallest period back, so that one lag per word is enough
  however often a word occurs.

Short texts are searched together.  Time grows with ``n log n`` in the number of words, and memory with
the longest text.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import text_slices
from txnrisk.session import ship_package

RESULT = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def find_runs(words: np.ndarray, longest: int, least_words: int, least_rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``words``, numbers that no two texts share.

    ``longest`` is the number of words of the longest text.
    """
    found = []
    at = np.arange(len(words))
    ids = np.full(len(words), -1)  # number of the c words up to each place, -1 where they occur once
    key, c = words, 1
    while len(at) and c < 2 * max(1, longest // least_rounds):
        order = np.argsort(key, kind="stable")
        key, place = key[order], at[order]
        same = key[1:] == key[:-1]
        lag = place[1:] - place[:-1]
        on = same & (lag <= c) & (2 * lag > c)
        end, lag = place[1:][on], lag[on]
        order = np.argsort(end)
        end, lag = end[order], lag[order]
        cut = np.flatnonzero((np.diff(end) != 1) | (np.diff(lag) != 0)) + 1
        if len(end):
            first, last = end[np.r_[0, cut]], end[np.r_[cut, len(end)] - 1]
            period = lag[np.r_[0, cut]]
            length = last - first + c + period
            long = length >= np.maximum(least_words, least_rounds * period)
            found.append((last[long] - length[long] + 1, length[long], period[long]))
        repeats = np.r_[same, False] | np.r_[False, same]
        again = place[repeats]
        ids[again] = np.cumsum(np.r_[True, ~same])[repeats]
        at = np.sort(again)
        at = at[at >= c]
        at = at[ids[at - c] >= 0]
        key = ids[at - c] * (len(words) + 1) + ids[at]
        ids[again] = -1
        c *= 2
    start, length, period = (np.concatenate([f[i] for f in found] or [np.zeros(0, int)]) for i in range(3))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _search(texts: list[bytes], least_words: int, least_rounds: int):
    """The runs of every text, and its words without the repeats."""
    number = defaultdict(count().__next__)
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.fromiter((number[w] for text in words for w in text), np.int64, sizes.sum())
    begins = np.r_[0, np.cumsum(sizes)]
    codes += np.repeat(np.arange(len(texts)), sizes) * len(number)
    start, length, period = find_runs(codes, int(sizes.max(initial=0)), least_words, least_rounds)
    of = np.searchsorted(begins, start, "right") - 1
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    lows, highs = np.searchsorted(of, np.arange(len(texts))), np.searchsorted(of, np.arange(len(texts)), "right")
    for i, (text, low, high) in enumerate(zip(words, lows.tolist(), highs.tolist())):
        if low < high:
            text = [w for w, k in zip(text, kept[begins[i]:begins[i + 1]].tolist()) if k]
        yield [{"start": s - int(begins[i]), "length": n, "period": p} for s, n, p in zip(
            start[low:high].tolist(), length[low:high].tolist(), period[low:high].tolist())], b" ".join(text).decode()


def _batches(least_words: int, least_rounds: int):
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                        ("collapsed", pa.string())])

    def run(batches):
        for batch in text_slices(batches, 1):
            runs, collapsed = zip(*_search([(t.as_py() or "").encode() for t in batch.column(1)], least_words, least_rounds))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, schema.field(1).type), pa.array(collapsed, pa.string())], schema=schema)
    return run


def periodic_runs(docs: DataFrame, least_words: int = 24, least_rounds: int = 3) -> DataFrame:
    """The periodic runs of every text: ``doc_id, runs, collapsed``.

    Words lie between ASCII white space and are numbered from 0.  A run is a stretch of words with smallest
    period ``p`` that no neighbouring word extends; it has at least ``least_words`` words and
    ``least_rounds`` (three or more) periods.  ``runs`` has ``start, length, period``, by start and then
    period.  ``collapsed`` keeps the first period of every run and all words outside of runs, joined by
    one space.

    Needs ``doc_id`` and ``text``, ignores other columns and returns one row per input row, repeats
    and null ids included.  A null or empty text has no runs and collapses to an empty one.
    """
    if least_rounds < 3:
        raise ValueError("runs of under three periods can be shorter than the words that a diagonal is read by")
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_batches(least_words, least_rounds), RESULT)


def run_digests(found: DataFrame) -> DataFrame:
    """Per text: number of runs, the run with most periods (the first of equals), and digests of all runs and of the collapsed text."""
    longer = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("best", F.aggregate("runs", none, longer)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
