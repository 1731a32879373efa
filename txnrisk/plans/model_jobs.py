"""Jobs for the classifier and the threshold choice.

The ``*_standin`` data flow (``pr_curve``, ``threshold_sweep``, ``f1_at_threshold``,
``select_threshold``, ``flag_accounts``) scores accounts by their share of small transfers
(``from_small_ratio``) instead of a model score.  That keeps the threshold logic checkable
against exact expected results without training; the end-to-end job feeds the same operators
with model scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions import scalars as S
from txnrisk.operators import cutoff as C
from txnrisk.operators import features as FE
from txnrisk.operators import model as M
from txnrisk.operators import profiles as PR
from txnrisk.operators import thresholds as T
from txnrisk.operators.boosting import BoostedTrees
from txnrisk.operators.comparison import feature_distances, unusual_features
from txnrisk.plans.ledger_jobs import account_feature_core
from txnrisk.session import keep
from txnrisk.sources.tables import Inputs, load_inputs


def feature_core(inputs: Inputs, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    return FE.feature_table(C.leakage_cutoff(inputs.transfers, inputs.alerts, cfg), inputs.alerts, cfg)


def full_features(inputs: Inputs, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    allowed = keep(C.leakage_cutoff(inputs.transfers, inputs.alerts, cfg))
    return FE.feature_table(allowed, inputs.alerts, cfg, vocabulary=PR.collect_vocabulary(allowed))


def score_list_features(score_list: DataFrame, features: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feature rows for every scoring line; zeros for accounts without allowed transfers.

    The feature table is first cut to the scored accounts with a broadcast semi-join, so only
    those rows are shuffled.
    """
    wanted = score_list.select("acct").distinct()
    n = wanted.count()
    wanted = F.broadcast(wanted) if n <= cfg.broadcast_row_limit else wanted
    rows = features.drop("label").join(wanted, "acct", "left_semi").withColumn("in_features", F.lit(True))
    cols = [c for c in rows.columns if c not in ("acct", "in_features")]
    out = FE.zero_filled(score_list.select("line_no", "acct").join(rows, "acct", "left"), cols)
    return out.withColumn("in_features", F.coalesce("in_features", F.lit(False))).select(
        "line_no", "acct", "in_features", *cols)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    s = score_list_features(i.score_list, feature_core(i))
    return s.select("line_no", "acct", "in_features", "from_txn_cnt", "to_txn_cnt", "from_amt_sum",
                    "to_amt_sum", "from_small_ratio", "net_amt")


# ---------------------------------------------------------------- stand-in scores

def _standin_features(inputs: Inputs, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The labelled feature accounts with their shares of small transfers, and nothing else."""
    legs = PR.side_legs(C.leakage_cutoff(inputs.transfers, inputs.alerts, cfg), cfg)
    small = legs.groupBy("acct").agg(*PR.wide_profile_columns(("small",), cfg))
    return C.label_accounts(small.select("acct", "from_small_ratio"), inputs.alerts, cfg)


def _standin_validation(core: DataFrame) -> DataFrame:
    return core.select("acct", "label", F.col("from_small_ratio").alias("score"))


def _standin_scores(inputs: Inputs, core: DataFrame) -> DataFrame:
    s = score_list_features(inputs.score_list, core)
    return s.select("line_no", "acct", T.clip_scores(F.col("from_small_ratio")).alias("score"))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    c = T.pr_curve(_standin_validation(_standin_features(load_inputs(spark, data_dir))))
    return c.select("thr", "tp", "fp", "precision", "recall", "f1")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return T.threshold_sweep(spark, _standin_scores(i, _standin_features(i))).select("i", "t", "alerts")


def f1_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    curve = T.pr_curve(_standin_validation(_standin_features(load_inputs(spark, data_dir))))
    return T.f1_at_threshold(spark, curve).select("i", "t", "f1")


def _choose(spark: SparkSession, validation: DataFrame, scores: DataFrame, cfg: RiskConfig) -> DataFrame:
    sweep = T.threshold_sweep(spark, scores, cfg)
    f1s = T.f1_at_threshold(spark, T.pr_curve(validation), cfg)
    return T.select_threshold(sweep, f1s, scores, cfg)


def _standins(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stand-in validation rows and scoring-line scores from one persisted table."""
    i = load_inputs(spark, data_dir)
    core = keep(_standin_features(i))
    return _standin_validation(core), keep(_standin_scores(i, core))


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    val, scores = _standins(spark, data_dir)
    return _choose(spark, val, scores, DEFAULT_CONFIG)


def flag_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    val, scores = _standins(spark, data_dir)
    chosen = _choose(spark, val, scores, DEFAULT_CONFIG)
    return T.flag_accounts(scores, chosen).select("line_no", "acct", "score", "label")


def flagged_account_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flagged account with each partner: transfers and money both ways, days, and known marks."""
    inputs = load_inputs(spark, data_dir)
    flagged = keep(flag_accounts(spark, data_dir).where("label = 1").select("acct").distinct())
    traded = (C.complete_transfers(C.leakage_cutoff(inputs.transfers, inputs.alerts)).where("from_acct <> to_acct")
              .select("from_acct", "to_acct", "txn_date", S.ntd_amount("txn_amt", "currency_type").alias("ntd")))
    # Both directions of a pair are summed first, so that a busy account arrives as one row per partner.
    pairs = traded.groupBy("from_acct", "to_acct").agg(F.count("*").alias("cnt"), F.sum("ntd").alias("ntd"), F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))
    sides = pairs.selectExpr("stack(2, from_acct, to_acct, true, to_acct, from_acct, false) AS (acct, partner, sent)", "cnt", "ntd", "first", "last")
    total = lambda c, sent: F.coalesce(F.sum(F.when(F.col("sent") == sent, F.col(c))), F.lit(0))
    files = sides.join(flagged, "acct", "left_semi").groupBy("acct", "partner").agg(
        total("cnt", True).alias("sent_cnt"), total("cnt", False).alias("received_cnt"), total("ntd", True).alias("sent_ntd"), total("ntd", False).alias("received_ntd"),
        F.min("first").alias("first_day"), F.max("last").alias("last_day"))
    mark = lambda accounts, name: accounts.select(F.col("acct").alias("partner")).distinct().withColumn(name, F.lit(True))
    files = flagged.join(files, "acct", "left").join(mark(inputs.alerts, "partner_alerted"), "partner", "left").join(mark(flagged, "partner_flagged"), "partner", "left")
    return files.fillna(0, ["sent_cnt", "received_cnt", "sent_ntd", "received_ntd"]).fillna(False).select(
        "acct", "partner", "sent_cnt", "received_cnt", "sent_ntd", "received_ntd", "first_day", "last_day", "partner_alerted", "partner_flagged")


def flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features in which each flagged account differs most from all other accounts."""
    core = account_feature_core(spark, data_dir)
    scores = keep(_standin_scores(load_inputs(spark, data_dir), core))
    flags = T.flag_accounts(scores, _choose(spark, _standin_validation(core), scores, DEFAULT_CONFIG))
    return unusual_features(core, flags.where("label = 1"), FE.core_feature_names())


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the accounts to score lie from those that the classifier learns from, feature by feature."""
    core = account_feature_core(spark, data_dir)
    scored = score_list_features(load_inputs(spark, data_dir).score_list.dropDuplicates(["acct"]), core)
    return feature_distances(core, keep(scored), FE.core_feature_names())


# ---------------------------------------------------------------- classifier

def _labelled_accounts(inputs: Inputs) -> DataFrame:
    return C.label_accounts(C.account_universe(C.leakage_cutoff(inputs.transfers, inputs.alerts)), inputs.alerts)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stratified_split(_labelled_accounts(load_inputs(spark, data_dir)))


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.class_weight(stratified_split(spark, data_dir))


@dataclass
class FittedDetector:
    model: BoostedTrees
    columns: list[str]
    design: DataFrame
    split: DataFrame
    weight: DataFrame


# A tree needs a pass for each of its levels.  A task of such a pass takes about 40 ms without any rows, as long as 100,000
# rows take.  So there are few tasks, until the rows of one fill too much memory.
ROWS_A_TASK, MANY_TASKS, VALUES_A_TASK = 50_000, 12, 100_000_000


def fit_rows(design: DataFrame, split: DataFrame, weight: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> BoostedTrees:
    """Fit the boosted trees on the training rows of ``split``.

    The trees draw their row samples partition by partition.  Partitions that depend on the rows alone, in a
    fixed order, give the same trees on every cluster and after a lost executor.
    """
    rows, values = max(1, design.count()), M.feature_count(design)
    parts = max(min(-(-rows // ROWS_A_TASK), MANY_TASKS), -(-rows * values // VALUES_A_TASK))
    train = M.weighted_training_rows(design, split, weight).repartition(parts, "acct").sortWithinPartitions("acct")
    return M.train_classifier(train, cfg)


def fit_detector(features: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> FittedDetector:
    """Split, weight and fit the boosted trees on a labelled feature table."""
    features = keep(features)
    columns = M.feature_columns(features)
    design = keep(M.assemble(features, columns).select("acct", "label", "features"))
    split = keep(M.stratified_split(features.select("acct", "label"), cfg))
    weight = M.class_weight(split)
    return FittedDetector(fit_rows(design, split, weight, cfg), columns, design, split, weight)


def validation_scores(fit: FittedDetector) -> DataFrame:
    val = fit.design.join(fit.split.filter("is_validation").select("acct"), "acct", "left_semi")
    return M.positive_probability(fit.model, val).select("acct", "label", "score")


def scoring_scores(fit: FittedDetector, score_list: DataFrame, features: DataFrame,
                   cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = score_list_features(score_list, features, cfg)
    design = M.assemble(rows, fit.columns)
    return M.clipped(M.positive_probability(fit.model, design), cfg).select("line_no", "acct", "score")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``acct``, ``label`` and the dense feature vector, in the fixed training column order."""
    from pyspark.ml.functions import vector_to_array

    f = full_features(load_inputs(spark, data_dir))
    cols = M.feature_columns(f)
    return M.assemble(f, cols).select("acct", "label", vector_to_array("features").alias("features"))


def quality_from_scores(val: DataFrame) -> DataFrame:
    """Validation rows, positives, base rate, average precision and best F1 of ``(label, score)``."""
    curve = T.pr_curve(val)
    counts = val.agg(F.count(F.lit(1)).alias("val_rows"), F.count_if(F.col("label") == 1).alias("val_positives"))
    return counts.crossJoin(T.curve_summary(curve)).select(
        F.col("val_rows").cast("bigint"), F.col("val_positives").cast("bigint"),
        F.try_divide(F.col("val_positives").cast("double"), F.col("val_rows")).alias("base_rate"),
        "pr_auc", "best_f1")
