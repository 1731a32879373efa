"""Jobs over the ledger: lookups, cutoff, per-account profiles and counterparty pairs.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and reads the Parquet tables
``transfers``, ``alerts`` and ``score_list`` in ``data_dir``.  The result is lazy; the caller decides
whether to collect it, write it or chain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.config import CHANNEL_RISK, DEFAULT_CONFIG, FX_RATES_TO_NTD, RiskConfig
from txnrisk.functions import scalars as S
from txnrisk.operators import cutoff as C
from txnrisk.operators import features as FE
from txnrisk.operators import pairs as P
from txnrisk.operators import profiles as PR
from txnrisk.operators.centrality import pagerank
from txnrisk.operators.cycles import round_trips
from txnrisk.operators.flows import pass_through
from txnrisk.session import keep, staged_table
from txnrisk.sources.tables import Inputs, load_inputs


def _allowed(inputs: Inputs, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    return C.leakage_cutoff(inputs.transfers, inputs.alerts, cfg)


# ---------------------------------------------------------------- per-transfer lookups

def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_inputs(spark, data_dir).transfers
    return t.select("from_acct", "to_acct", "txn_date", "txn_time", "txn_amt", "currency_type",
                    S.ntd_amount("txn_amt", "currency_type").alias("txn_amt_ntd"))


def txn_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_inputs(spark, data_dir).transfers
    return t.select("txn_time").distinct().withColumn("txn_hour", S.txn_hour("txn_time"))


def offset_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    offsets = i.transfers.select(F.col("txn_date").alias("offset")).unionByName(
        i.alerts.select(F.col("event_date").alias("offset")))
    return offsets.filter(F.col("offset").isNotNull()).distinct().withColumn("day", S.offset_to_date("offset"))


def high_risk_currency_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_inputs(spark, data_dir).transfers
    return t.select("currency_type").distinct().withColumn(
        "is_high_risk_curr", S.high_risk_currency_flag("currency_type"))


def currency_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_inputs(spark, data_dir).transfers
    return t.select("currency_type").distinct().withColumn(
        "curr_country_risk", S.currency_risk_score("currency_type"))


def off_hours_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_inputs(spark, data_dir).transfers
    return t.select("txn_time").distinct().withColumn("txn_hour", S.txn_hour("txn_time")).withColumn(
        "is_safe_hour", S.off_hours_flag("txn_hour"))


def channel_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_inputs(spark, data_dir).transfers
    return t.select("channel_type").distinct().withColumn("channel_risk", S.channel_risk_score("channel_type"))


def cross_bank_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_inputs(spark, data_dir).transfers
    return t.select("from_acct_type", "to_acct_type").distinct().withColumn(
        "is_cross_bank", S.cross_bank_flag("from_acct_type", "to_acct_type"))


def small_txn_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_inputs(spark, data_dir).transfers
    return t.select("txn_amt", "currency_type").distinct().withColumn(
        "txn_amt_ntd", S.ntd_amount("txn_amt", "currency_type")).withColumn(
        "is_small", S.small_txn_flag("txn_amt_ntd"))


# ---------------------------------------------------------------- alerts and the cutoff

def alert_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.alert_cutoffs(load_inputs(spark, data_dir).alerts)


def duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_alerts(load_inputs(spark, data_dir).alerts)


def attach_alert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return C.attach_alert_dates(i.transfers, i.alerts)


def leakage_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allowed ledger, persisted because every feature and graph job reads it."""
    return keep(_allowed(load_inputs(spark, data_dir)))


def leakage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return C.leakage_rejects(i.transfers, i.alerts)


def complete_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.complete_transfers(_allowed(load_inputs(spark, data_dir)))


def account_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.account_universe(_allowed(load_inputs(spark, data_dir)))


def label_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return C.label_accounts(C.account_universe(_allowed(i)), i.alerts)


# ---------------------------------------------------------------- side profiles

def _side_job(spark: SparkSession, data_dir: str, blocks: tuple[str, ...]) -> DataFrame:
    allowed = _allowed(load_inputs(spark, data_dir))
    codes = PR.value_codes(allowed) if "distinct" in blocks else None
    return PR.side_profile(PR.side_legs(allowed), blocks, codes=codes)


def side_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_job(spark, data_dir, ("amount",))


def side_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_job(spark, data_dir, ("distinct",))


def currency_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_job(spark, data_dir, ("currency_risk",))


def off_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_job(spark, data_dir, ("off_hours",))


def channel_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_job(spark, data_dir, ("channel_risk",))


def cross_bank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_job(spark, data_dir, ("cross_bank",))


def small_txn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_job(spark, data_dir, ("small",))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.category_vocabulary(_allowed(load_inputs(spark, data_dir)))


def side_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.side_category_counts(PR.side_legs(_allowed(load_inputs(spark, data_dir))))


def merge_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.merged_sides(_allowed(load_inputs(spark, data_dir)))


def net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    m = FE.merged_sides(_allowed(load_inputs(spark, data_dir)))
    return m.withColumns(FE.net_flow_columns()).select("acct", "net_amt", "io_ratio")


def account_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return FE.flow_summary(_allowed(i), i.alerts)


# ---------------------------------------------------------------- counterparty pairs

def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_table(C.complete_transfers(_allowed(load_inputs(spark, data_dir))))


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.directed_pairs(_pairs(spark, data_dir)).select(
        "from_acct", "to_acct", "transfers", "acct_lo", "acct_hi")


def one_way_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.directed_pairs(_pairs(spark, data_dir)).select(
        "from_acct", "to_acct", "one_way_literal", "one_way_directed")


def partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.partner_counts(P.directed_pairs(_pairs(spark, data_dir)))


def one_way_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.one_way_partners(P.directed_pairs(_pairs(spark, data_dir)))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.reciprocal_pairs(_pairs(spark, data_dir))


def top_partner_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    pairs = P.pair_table(C.complete_transfers(_allowed(i)))
    flagged = C.alerted_accounts(i.alerts).withColumn("label", F.lit(1))
    return P.top_partner_accounts(pairs, flagged)


def approx_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_partner_counts(P.partner_sketches(C.complete_transfers(_allowed(load_inputs(spark, data_dir)))))


def approx_account_count(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog count of distinct accounts per day and over the whole allowed ledger."""
    allowed = _allowed(load_inputs(spark, data_dir))
    legs = allowed.select("txn_date", F.explode(F.array("from_acct", "to_acct")).alias("acct"))
    est = F.approx_count_distinct("acct", rsd).cast("bigint").alias("accounts")
    per_day = legs.filter(F.col("txn_date").isNotNull()).groupBy("txn_date").agg(est)
    overall = legs.agg(est).select(F.lit(None).cast("int").alias("txn_date"), "accounts")
    return per_day.unionByName(overall)


# ---------------------------------------------------------------- feature table

def account_feature_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48-feature labelled table, written keyed by account (hash-partitioned, sorted) and read back."""
    i = load_inputs(spark, data_dir)
    return staged_table(spark, "feature_core", data_dir,
                        lambda: FE.keyed_by_account(FE.feature_table(_allowed(i), i.alerts)))


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full labelled feature table, including the per-value category counts."""
    i = load_inputs(spark, data_dir)
    allowed = keep(_allowed(i))
    vocab = PR.collect_vocabulary(allowed)
    return FE.feature_table(allowed, i.alerts, vocabulary=vocab)


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["from_is_safe_hour_cnt", "to_is_safe_hour_cnt", "from_small_cnt", "to_small_cnt",
            "from_total_partners", "to_total_partners"]
    return account_feature_core(spark, data_dir).select("acct", *cols)


def account_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last active day, pauses between active days, and smallest and largest amount per account."""
    legs = _allowed(load_inputs(spark, data_dir)).select(
        F.explode(F.array("from_acct", "to_acct")).alias("acct"), "txn_date",
        S.ntd_amount("txn_amt", "currency_type").alias("txn_amt_ntd")).where("acct is not null")
    days = legs.groupBy("acct", "txn_date").agg(F.min("txn_amt_ntd").alias("low"), F.max("txn_amt_ntd").alias("high"))
    before = F.lag("txn_date").over(Window.partitionBy("acct").orderBy("txn_date"))
    gaps = days.withColumn("gap", F.col("txn_date") - before)
    return gaps.groupBy("acct").agg(
        F.count("txn_date").alias("active_days"), F.min("txn_date").alias("first_day"), F.max("txn_date").alias("last_day"),
        F.coalesce(F.avg("gap"), F.lit(0.0)).alias("mean_gap"), F.coalesce(F.max("gap"), F.lit(0)).alias("max_gap"),
        F.coalesce(F.min("low"), F.lit(0.0)).alias("min_ntd"), F.coalesce(F.max("high"), F.lit(0.0)).alias("max_ntd"))


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the money an account receives it sends on, and how much of it within two days."""
    i = load_inputs(spark, data_dir)
    return C.label_accounts(pass_through(C.complete_transfers(_allowed(i))), i.alerts)


def round_trip_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money that returns to its sender through two other accounts within a week, and how many of the three were alerted."""
    i = load_inputs(spark, data_dir)
    trips = round_trips(C.complete_transfers(_allowed(i)))
    known = C.alerted_accounts(i.alerts)
    for place in ("origin", "via_1", "via_2"):
        trips = trips.join(known.select(F.col("acct").alias(place), F.lit(1).alias(f"{place}_known")), place, "left")
    alerted = sum(F.coalesce(f"{place}_known", F.lit(0)) for place in ("origin", "via_1", "via_2"))
    return trips.select("origin", "via_1", "via_2", "first_day", "fastest_days", "returned_ntd", alerted.cast("int").alias("alerted"))


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every account in the network of allowed transfers."""
    allowed = keep(_allowed(load_inputs(spark, data_dir)))
    ranks = pagerank(C.account_universe(allowed), C.complete_transfers(allowed))
    allowed.unpersist()
    return ranks


# ---------------------------------------------------------------- validation report

def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts over the raw ledger, one row per metric."""
    t = load_inputs(spark, data_dir).transfers
    counts = t.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("to_acct").isNull()).alias("null_to_acct"),
        F.count_if(F.col("txn_amt").isNull()).alias("null_amount"),
        F.count_if(F.col("txn_amt") == 0).alias("zero_amount"),
        F.count_if(F.col("txn_date").isNull()).alias("null_date"),
        F.count_if(~S.hour_is_readable("txn_time")).alias("unreadable_time"),
        F.count_if(~F.coalesce(F.col("currency_type").isin(*FX_RATES_TO_NTD), F.lit(False))).alias("unrated_currency"),
        F.count_if(~F.coalesce(F.col("channel_type").isin(*CHANNEL_RISK), F.lit(False))).alias("unlisted_channel"),
        F.count_if(F.col("from_acct") == F.col("to_acct")).alias("self_transfer"),
        F.count_if(((F.col("is_self_txn") == "Y") & (F.col("from_acct") != F.col("to_acct")))
                   | ((F.col("is_self_txn") == "N") & (F.col("from_acct") == F.col("to_acct")))).alias("self_flag_mismatch"),
    )
    distinct_rows = t.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    both = counts.crossJoin(distinct_rows).withColumn(
        "repeated_rows", F.col("rows") - F.col("distinct_rows")).drop("distinct_rows")
    metrics = ["rows", "null_to_acct", "null_amount", "zero_amount", "null_date", "unreadable_time",
               "unrated_currency", "unlisted_channel", "self_transfer", "self_flag_mismatch", "repeated_rows"]
    return both.select(*[F.col(m).cast("bigint") for m in metrics]).unpivot(
        [], metrics, "metric", "value")

