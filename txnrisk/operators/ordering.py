"""Global order without a single-partition window.

``Window.orderBy`` with no partitioning moves every row into one task.  ``ordered_running_totals``
instead range-partitions the table on the order key, counts each range (one small row per range),
turns the counts into offsets on the driver, and runs the window inside each range only.  The
result is a dense 0-based row index and running sums that are exact over the whole table.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import keep


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def ordered_running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column] | None = None,
                           index_col: str = "_row", partitions: int | None = None) -> DataFrame:
    """Add ``index_col`` (0-based position in ``order``) and running totals ``{name: value}``.

    ``order`` must be a total order (break ties explicitly) for the index to be deterministic.
    """
    sums = sums or {}
    n = _partitions(df, partitions)
    parted = keep(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    per_range = parted.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(f"_s_{k}") for k, v in sums.items()]
    ).collect()
    per_range = sorted(per_range, key=lambda r: r["_pid"])
    pids = [r["_pid"] for r in per_range]

    def offsets(field: str) -> Column:
        values = [r[field] or 0 for r in per_range]
        starts = [0] + list(accumulate(values))[:-1]
        if not pids:
            return F.lit(0)
        pairs = []
        for p, s in zip(pids, starts):
            pairs += [F.lit(p), F.lit(s)]
        return F.element_at(F.create_map(*pairs), F.col("_pid"))

    w = Window.partitionBy("_pid").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = parted.withColumn(index_col, (F.row_number().over(w) - 1 + offsets("_n")).cast("bigint"))
    for k, v in sums.items():
        out = out.withColumn(k, F.sum(v).over(running) + offsets(f"_s_{k}"))
    return out.drop("_pid")
