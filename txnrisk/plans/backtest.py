"""An honest test of detection over time: learn from what was known on one day, and look a month ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators import cutoff as C
from txnrisk.operators import features as FE
from txnrisk.operators import model as M
from txnrisk.plans import model_jobs as MJ
from txnrisk.session import staged_table
from txnrisk.sources.tables import Inputs, load_inputs


def snapshot(inputs: Inputs, day: int, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Features of the accounts as known before ``day``, and ``label`` 1 if an alert follows within the horizon.

    Accounts that were alerted before, or on an unknown day, are left out.  Nothing that happens on
    ``day`` or later changes a feature.
    """
    allowed = C.leakage_cutoff(inputs.transfers, inputs.alerts, cfg).where(F.col("txn_date") < day)
    features = FE.feature_table(allowed, inputs.alerts, cfg).drop("label")
    alerted = C.alert_cutoffs(inputs.alerts, cfg).select("acct", "cutoff_offset", F.lit(True).alias("alerted"))
    candidates = features.join(alerted, "acct", "left").where(F.col("alerted").isNull() | (F.col("cutoff_offset") >= day))
    soon = F.coalesce(F.col("cutoff_offset") < day + cfg.backtest_horizon, F.lit(False)).cast("int")
    return candidates.select(*features.columns, soon.alias("label"))


def score_ahead(train: DataFrame, test: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """``acct, label, score`` of every test row by a classifier that learns from all training rows.

    Without training rows every score is 0.
    """
    columns = M.feature_columns(train)
    labels = train.select("acct", "label", F.lit(False).alias("is_validation"))
    if train.isEmpty():
        return test.select("acct", "label", F.lit(0.0).alias("score"))
    model = MJ.fit_rows(M.assemble(train, columns).select("acct", "label", "features"), labels, M.class_weight(labels), cfg)
    return M.positive_probability(model, M.assemble(test, columns)).select("acct", "label", "score")


def backtest_row(train: DataFrame, scored: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Candidates and positives of both days, average precision, and positives among the highest scores."""
    learned = train.agg(F.count("*").alias("train_accounts"), F.count_if(F.col("label") == 1).alias("train_positives"))
    top = scored.orderBy(F.desc("score"), "acct").limit(cfg.band[1]).agg(F.count_if(F.col("label") == 1).alias("hits_170"))
    return learned.crossJoin(MJ.quality_from_scores(scored)).crossJoin(top).select(
        "train_accounts", "train_positives", F.col("val_rows").alias("test_accounts"), F.col("val_positives").alias("test_positives"), "pr_auc", "hits_170")


def forward_backtest(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """How well a classifier trained on one snapshot finds the accounts alerted in the month after the next."""
    inputs = load_inputs(spark, data_dir)
    train, test = (staged_table(spark, f"snapshot_{day}", data_dir, lambda: snapshot(inputs, day, cfg), cfg) for day in cfg.backtest_days)
    return backtest_row(train, staged_table(spark, "backtest_scores", data_dir, lambda: score_ahead(train, test, cfg), cfg), cfg)
