"""How accounts compare with each other, feature by feature.

Equal values of a feature are counted together before anything is sorted, so that the many accounts with a zero
arrive as one row.  All features then share one table sorted by feature and value.  Every account has one value of
each feature, so the running totals of a feature start at a known number and no task has to hold a whole feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.ordering import ordered_running_totals

#: Values that agree to so many decimals are equal: sums differ in their last digits between runs.
PLACES = 6


def feature_values(features: DataFrame, names: list[str]) -> DataFrame:
    """``acct, feature_no, value, rounded``: one row per account and feature."""
    values = F.posexplode(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names])).alias("feature_no", "value")
    return features.select("acct", values).withColumn("rounded", F.bround("value", PLACES))


def _named(feature_no: str, names: list[str]) -> Column:
    return F.get(F.array(*map(F.lit, names)), F.col(feature_no)).alias("feature")


def unusual_features(features: DataFrame, chosen: DataFrame, names: list[str], most: int = 5) -> DataFrame:
    """The ``most`` features in which each account of ``chosen(acct)`` differs most from all rows of ``features``.

    ``rarity`` is the share of accounts with a smaller value or that with a larger one, whichever is more.
    Accounts without a row in ``features`` are left out.
    """
    counts = feature_values(features, names).groupBy("feature_no", "rounded").agg(F.count("*").alias("same"))
    ranked = ordered_running_totals(counts, [F.col("feature_no"), F.col("rounded")], {"up_to": F.col("same")})
    accounts = features.count()
    up_to = F.col("up_to") - F.col("feature_no") * F.lit(accounts)
    shares = ranked.select("feature_no", "rounded", ((up_to - F.col("same")) / accounts).alias("below"), ((accounts - up_to) / accounts).alias("above"))
    own = feature_values(features.join(chosen.select("acct").distinct(), "acct", "left_semi"), names).join(shares, ["feature_no", "rounded"])
    own = own.select("acct", _named("feature_no", names), "value", F.when(F.col("below") >= F.col("above"), "high").otherwise("low").alias("direction"),
                     F.greatest("below", "above").alias("rarity"))
    rank = F.row_number().over(Window.partitionBy("acct").orderBy(F.desc("rarity"), "feature"))
    return own.withColumn("rank", rank).where(F.col("rank") <= most).select("acct", "rank", "feature", "value", "direction", "rarity")


def feature_distances(learned: DataFrame, scored: DataFrame, names: list[str]) -> DataFrame:
    """Mean of every feature in two groups of accounts, and the largest gap between their cumulative shares.

    The gap is 0 for equal groups and 1 for groups that do not overlap.  An empty group makes its mean and the gap null.
    """
    group = lambda rows, mark: feature_values(rows, names).withColumn("learns", F.lit(mark))
    both = group(learned, 1).union(group(scored, 0))
    learns, scores = F.sum("learns").alias("learn"), F.sum(1 - F.col("learns")).alias("score")
    mean = lambda mark: F.avg(F.when(F.col("learns") == mark, F.col("value")))
    means = both.groupBy("feature_no").agg(mean(1).alias("learn_mean"), mean(0).alias("score_mean"))
    ranked = ordered_running_totals(both.groupBy("feature_no", "rounded").agg(learns, scores), [F.col("feature_no"), F.col("rounded")],
                                    {"learn_to": F.col("learn"), "score_to": F.col("score")})
    share = lambda total, rows: F.try_divide(F.col(total) - F.col("feature_no") * F.lit(rows), F.lit(rows))
    gap = F.abs(share("learn_to", learned.count()) - share("score_to", scored.count()))
    every = learned.sparkSession.range(len(names)).select(F.col("id").cast("int").alias("feature_no"))
    return (every.join(means, "feature_no", "left").join(ranked.groupBy("feature_no").agg(F.max(gap).alias("distance")), "feature_no", "left")
            .select(_named("feature_no", names), "learn_mean", "score_mean", "distance"))
