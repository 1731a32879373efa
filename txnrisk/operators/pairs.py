"""Counterparty pairs and partner features.

All pair features come from one aggregate keyed by the *unordered* pair ``(acct_lo, acct_hi)``:
it counts the transfers in each direction, so the reverse of a directed pair is found in the same
row instead of through a self-join.  Distinct pairs, one-way flags, reciprocal pairs and partner
counts are all narrow projections of that table, followed by one group-by on ``acct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.scalars import ntd_amount
from txnrisk.operators.profiles import SIDES


def pair_table(complete: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per unordered account pair with transfers and NTD sums in each direction.

    ``n_lo_hi`` counts transfers from the smaller account (code-point order) to the larger one,
    ``n_hi_lo`` the reverse.  A self-pair has ``acct_lo = acct_hi`` and all its transfers in
    ``n_lo_hi``.
    """
    fwd = F.col("from_acct") <= F.col("to_acct")
    ntd = ntd_amount("txn_amt", "currency_type", cfg)
    return (
        complete.select(
            F.least("from_acct", "to_acct").alias("acct_lo"),
            F.greatest("from_acct", "to_acct").alias("acct_hi"),
            fwd.alias("fwd"), ntd.alias("ntd"))
        .groupBy("acct_lo", "acct_hi")
        .agg(
            F.count_if(F.col("fwd")).alias("n_lo_hi"),
            F.count_if(~F.col("fwd")).alias("n_hi_lo"),
            F.coalesce(F.sum(F.when(F.col("fwd"), F.col("ntd"))), F.lit(0.0)).alias("ntd_lo_hi"),
            F.coalesce(F.sum(F.when(~F.col("fwd"), F.col("ntd"))), F.lit(0.0)).alias("ntd_hi_lo"),
        )
    )


def directed_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct directed pairs with their transfer count and both one-way flags.

    ``one_way_literal`` is ``from_acct != to_acct``: in this mode a pair counts as mutual only when it
    is a self-pair, which keeps existing feature values comparable.  ``one_way_directed`` is the intended
    test: no transfer in the reverse direction (a self-pair is its own reverse).
    """
    lo, hi = F.col("acct_lo"), F.col("acct_hi")
    distinct_ends = lo != hi
    rows = F.array(
        F.when(F.col("n_lo_hi") > 0, F.struct(
            lo.alias("from_acct"), hi.alias("to_acct"), F.col("n_lo_hi").alias("transfers"),
            distinct_ends.alias("one_way_literal"),
            (distinct_ends & (F.col("n_hi_lo") == 0)).alias("one_way_directed"))),
        F.when(F.col("n_hi_lo") > 0, F.struct(
            hi.alias("from_acct"), lo.alias("to_acct"), F.col("n_hi_lo").alias("transfers"),
            F.lit(True).alias("one_way_literal"),
            (F.col("n_lo_hi") == 0).alias("one_way_directed"))),
    )
    return (
        pairs.select("acct_lo", "acct_hi", F.explode(rows).alias("p"))
        .filter(F.col("p").isNotNull())
        .select("p.*", "acct_lo", "acct_hi")
    )


def partner_legs(directed: DataFrame) -> DataFrame:
    """Each directed pair once for its sender (side 'from') and once for its receiver (side 'to')."""
    legs = F.explode(F.array(
        F.struct(F.col("from_acct").alias("acct"), F.lit("from").alias("side")),
        F.struct(F.col("to_acct").alias("acct"), F.lit("to").alias("side")),
    )).alias("leg")
    return directed.select(legs, "one_way_literal", "one_way_directed").select(
        "leg.acct", "leg.side", "one_way_literal", "one_way_directed")


def partner_counts(directed: DataFrame) -> DataFrame:
    """Distinct counterparties per account and side (pairs are already distinct)."""
    return partner_legs(directed).groupBy("acct", "side").agg(
        F.count(F.lit(1)).alias("total_partners"))


def one_way_partners(directed: DataFrame) -> DataFrame:
    """Counterparties reached one way only, in both modes, and their share of all counterparties."""
    total = F.count(F.lit(1))
    lit_n = F.count_if(F.col("one_way_literal"))
    dir_n = F.count_if(F.col("one_way_directed"))
    return partner_legs(directed).groupBy("acct", "side").agg(
        lit_n.alias("oneway_partners"),
        (lit_n / F.greatest(total, F.lit(1))).alias("oneway_ratio"),
        dir_n.alias("oneway_partners_directed"),
        (dir_n / F.greatest(total, F.lit(1))).alias("oneway_ratio_directed"),
    )


def wide_partner_features(directed: DataFrame, mode: str = "literal") -> DataFrame:
    """``{side}_total_partners``, ``{side}_oneway_partners`` and ``{side}_oneway_ratio`` per account."""
    flag = F.col("one_way_literal" if mode == "literal" else "one_way_directed")
    aggs = []
    for side in SIDES:
        on_side = F.col("side") == side
        total = F.count_if(on_side)
        oneway = F.count_if(on_side & flag)
        aggs += [
            total.alias(f"{side}_total_partners"),
            oneway.alias(f"{side}_oneway_partners"),
            (oneway / F.greatest(total, F.lit(1))).alias(f"{side}_oneway_ratio"),
        ]
    return partner_legs(directed).groupBy("acct").agg(*aggs)


def reciprocal_pairs(pairs: DataFrame) -> DataFrame:
    """Unordered pairs of two different accounts with transfers in both directions."""
    return pairs.filter(
        (F.col("acct_lo") != F.col("acct_hi")) & (F.col("n_lo_hi") > 0) & (F.col("n_hi_lo") > 0)
    ).select(
        "acct_lo", "acct_hi",
        F.col("n_lo_hi").alias("lo_to_hi"), F.col("n_hi_lo").alias("hi_to_lo"),
        F.col("ntd_lo_hi").alias("ntd_lo_to_hi"), F.col("ntd_hi_lo").alias("ntd_hi_to_lo"),
    )


def partners_overall(pairs: DataFrame) -> DataFrame:
    """Distinct other accounts each account sent to or received from (itself excluded)."""
    return (
        pairs.filter(F.col("acct_lo") != F.col("acct_hi"))
        .select(F.explode(F.array("acct_lo", "acct_hi")).alias("acct"))
        .groupBy("acct").agg(F.count(F.lit(1)).alias("partners"))
    )


def top_partner_accounts(pairs: DataFrame, labels: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the most distinct counterparties; ties by account ascending.

    ``orderBy(...).limit(k)`` plans as a top-k per partition followed by a merge of ``k`` rows per
    partition, so no task sorts the whole table.
    """
    top = partners_overall(pairs).orderBy(F.desc("partners"), F.asc("acct")).limit(k)
    # k rows only: a single-partition window is fine here.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("partners"), F.asc("acct"))).cast("int"))
    # Cut the label table to the k accounts first (broadcasting the k rows), then attach it.
    flagged = labels.select("acct", "label").join(F.broadcast(top.select("acct")), "acct", "left_semi")
    return ranked.join(flagged, "acct", "left").select(
        "rank", "acct", "partners", F.coalesce("label", F.lit(0)).cast("int").alias("label"))


#: Sketches have 2^14 registers, a standard error of 0.8 %; below about 2,000 partners they keep the hashes themselves.
SKETCH_BITS = 14


def partner_sketches(complete: DataFrame, *by: str) -> DataFrame:
    """``acct, side, *by, partners``: a sketch of the distinct counterparties, for example of each ``txn_date``.

    Sketches of days can be stored and merged later, without reading their transfers again.  A sketch grows with
    its partners up to a fixed size, so that accounts with few of them cost few bytes in the shuffle.
    """
    legs = F.explode(F.array(
        F.struct(F.col("from_acct").alias("acct"), F.lit("from").alias("side"), F.col("to_acct").alias("partner")),
        F.struct(F.col("to_acct").alias("acct"), F.lit("to").alias("side"), F.col("from_acct").alias("partner")),
    )).alias("leg")
    return complete.select(legs, *by).select("leg.*", *by).groupBy("acct", "side", *by).agg(
        F.hll_sketch_agg(F.xxhash64("partner"), SKETCH_BITS).alias("partners"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per account and side from those of any periods, which may overlap."""
    return sketches.groupBy("acct", "side").agg(F.hll_union_agg("partners").alias("partners"))


def approx_partner_counts(sketches: DataFrame) -> DataFrame:
    """Estimated distinct counterparties of every sketch."""
    return sketches.withColumn("approx_partners", F.hll_sketch_estimate("partners")).drop("partners")
