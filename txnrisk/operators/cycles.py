"""Money that comes back to its sender through two other accounts.

Each triangle of accounts is put together at the one with the fewest partners.  A hub then never pairs its payers
with its payees, and the number of pairs grows with the edges to the power 1.5 at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.scalars import ntd_amount
from txnrisk.session import work_dir


def _trips(first: Column, second: Column, third: Column, days: int) -> Column:
    """Every way to choose a day of each leg, in order and within ``days`` days: ``start, days, ntd``."""
    def after(leg: Column, day: Column, start: Column) -> Column:
        return F.filter(leg, lambda x: (x["day"] >= day) & (x["day"] <= start + days))

    def from_start(a: Column) -> Column:
        return F.flatten(F.transform(after(second, a["day"], a["day"]), lambda b: F.transform(
            after(third, b["day"], a["day"]), lambda c: F.struct(
                a["day"].alias("start"), (c["day"] - a["day"]).alias("days"), F.least(a["ntd"], b["ntd"], c["ntd"]).alias("ntd")))))
    return F.flatten(F.transform(first, from_start))


def round_trips(complete: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """``origin, via_1, via_2`` of all round trips of at most ``round_trip_days`` days, with their figures.

    Uses dated transfers of a positive amount between different accounts.  A trip carries its smallest amount;
    ``returned_ntd`` is the most that one trip carried.  Of a day's transfers between two accounts the largest decides.
    """
    work_dir(complete.sparkSession)
    moved = complete.select("from_acct", "to_acct", F.col("txn_date").alias("day"), ntd_amount("txn_amt", "currency_type", cfg).alias("ntd"))
    moved = moved.where((F.col("from_acct") != F.col("to_acct")) & F.col("day").isNotNull() & (F.col("ntd") > 0) & (F.col("ntd") < float("inf")))
    daily = moved.repartition("from_acct", "to_acct").groupBy("from_acct", "to_acct", "day").agg(F.max("ntd").alias("ntd"))
    legs = daily.groupBy("from_acct", "to_acct").agg(F.sort_array(F.collect_list(F.struct("day", "ntd"))).alias("days")).checkpoint()

    # Accounts have numbers until the round trips are found, as names are long.
    accounts = legs.select(F.explode(F.array("from_acct", "to_acct")).alias("acct")).groupBy("acct").agg(F.count("*").alias("n"))
    accounts = accounts.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    end = lambda side: accounts.select(F.col("acct").alias(f"{side}_acct"), F.struct("n", "number").alias(side))
    legs = legs.join(end("from"), "from_acct").join(end("to"), "to_acct").select("from", "to", "days").checkpoint()
    sender_is_least = F.col("from") < F.col("to")
    out = legs.where(sender_is_least).select(F.col("from.number").alias("a"), F.col("to.number").alias("b"), F.col("days").alias("ab"))
    back = legs.where(~sender_is_least).select(F.col("to.number").alias("a"), F.col("from.number").alias("c"), F.col("days").alias("ca"))
    closing = legs.select(F.col("from.number").alias("b"), F.col("to.number").alias("c"), F.col("days").alias("bc"))
    # Two legs that are never close in time are in no trip, whatever the third.
    close = F.exists("ab", lambda x: F.exists("ca", lambda y: F.abs(x["day"] - y["day"]) <= cfg.round_trip_days))
    rings = out.join(back, "a").where((F.col("b") != F.col("c")) & close).join(closing, ["b", "c"])

    turn = lambda x, y, z, xy, yz, zx: F.struct(F.col(x).alias("origin"), F.col(y).alias("via_1"), F.col(z).alias("via_2"),
                                                _trips(F.col(xy), F.col(yz), F.col(zx), cfg.round_trip_days).alias("trips"))
    turns = rings.select(F.explode(F.array(turn("a", "b", "c", "ab", "bc", "ca"), turn("b", "c", "a", "bc", "ca", "ab"),
                                           turn("c", "a", "b", "ca", "ab", "bc"))).alias("t")).select("t.*").where(F.size("trips") > 0)
    trips = turns.select("origin", "via_1", "via_2", F.array_min("trips.start").alias("first_day"), F.array_min("trips.days").alias("fastest_days"),
                         F.array_max("trips.ntd").alias("returned_ntd"))
    for place in ("origin", "via_1", "via_2"):
        trips = trips.withColumnRenamed(place, "number").join(accounts.select("number", F.col("acct").alias(place)), "number").drop("number")
    return trips.select("origin", "via_1", "via_2", "first_day", "fastest_days", "returned_ntd")
