"""How long money stays in an account: receipts matched with later payments, first in, first out.

No row is matched with another one.  With all receipts and all used payments laid end to end, the k-th unit
received is the k-th unit sent on, so that running totals tell how much of a day's payments comes from
recent receipts.  A busy account reaches its window as one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.scalars import ntd_amount

#: Amounts are added in millionths, so that what was fully sent on leaves exactly nothing.
MONEY = "decimal(38,6)"


def pass_through(complete: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per receiving account: money received, sent on, and sent on within ``fast_days`` days.

    Uses dated transfers of a positive amount between two accounts.  A day's receipts come before its
    payments.  Payments beyond the money received so far count for nothing.
    """
    moved = complete.select("from_acct", "to_acct", "txn_date", ntd_amount("txn_amt", "currency_type", cfg).try_cast("decimal(28,6)").alias("ntd"))
    moved = moved.where((F.col("from_acct") != F.col("to_acct")) & F.col("txn_date").isNotNull() & (F.col("ntd") > 0))
    zero = F.lit(0).cast("decimal(28,6)")
    days = moved.select(F.explode(F.array(
        F.struct(F.col("to_acct").alias("acct"), "txn_date", F.col("ntd").alias("received"), zero.alias("sent")),
        F.struct(F.col("from_acct").alias("acct"), "txn_date", zero.alias("received"), F.col("ntd").alias("sent")))).alias("leg")).groupBy(
        "leg.acct", "leg.txn_date").agg(F.sum("leg.received").cast(MONEY).alias("received"), F.sum("leg.sent").cast(MONEY).alias("sent"))

    by_day = Window.partitionBy("acct").orderBy("txn_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_day.rangeBetween(Window.unboundedPreceding, -cfg.fast_days - 1)
    days = days.select("acct", "txn_date", F.sum("received").over(so_far).cast(MONEY).alias("in_total"), F.sum("sent").over(so_far).cast(MONEY).alias("out_total"),
                       F.coalesce(F.sum("received").over(before), F.lit(0)).cast(MONEY).alias("old_total"))
    # What waits is the running net above its lowest value so far; the rest of all receipts was sent on.
    net = F.col("in_total") - F.col("out_total")
    days = days.withColumn("lowest", F.least(F.min(net).over(so_far), F.lit(0)))
    days = days.withColumn("passed", (F.col("out_total") + F.col("lowest")).cast(MONEY))
    fast = F.col("passed") - F.greatest(F.coalesce(F.lag("passed").over(by_day), F.lit(0).cast(MONEY)), "old_total")
    days = days.withColumn("fast", F.greatest(fast, F.lit(0)))
    total = days.groupBy("acct").agg(F.max("in_total").cast("double").alias("received_ntd"), F.max("passed").cast("double").alias("passed_ntd"), F.sum("fast").cast("double").alias("fast_ntd"))
    return total.where("received_ntd > 0").withColumn("fast_share", F.col("fast_ntd") / F.col("received_ntd"))
