"""The end-to-end detection job and its run report.

``detect_accounts`` runs the stages in order and stages each one's output under the work folder,
keyed by the input files and the configuration:

1. allowed ledger -> 2. feature table -> 3. node embeddings -> 4. boosted trees ->
5. validation and scoring-list scores -> 6. threshold, flags and the submission file.

A rerun after a failure (or a second job on the same inputs) resumes from the last completed stage.
Any error stops the run; ``python -m txnrisk.cli`` turns it into a failure exit status.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators import cutoff as C
from txnrisk.operators import features as FE
from txnrisk.operators import model as M
from txnrisk.operators import profiles as PR
from txnrisk.operators import thresholds as T
from txnrisk.operators.boosting import BoostedTrees
from txnrisk.plans import model_jobs as MJ
from txnrisk.plans.embedding_jobs import node_embeddings
from txnrisk.plans.graph_jobs import build_subgraph
from txnrisk.session import job_dir, keep, stage_exists, stage_key, staged_folder, staged_table
from txnrisk.sources.deliveries import ingest_deliveries
from txnrisk.sources.submission import read_submission, write_submission
from txnrisk.sources.tables import load_inputs, table


def embedding_columns(cfg: RiskConfig = DEFAULT_CONFIG) -> list[str]:
    return [f"gnn_feat_{i}" for i in range(cfg.gcn_output)]


def features_with_embeddings(features: DataFrame, emb: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feature table widened by one column per embedding dimension (zeros off the subgraph)."""
    zeros = F.array_repeat(F.lit(0.0), cfg.gcn_output)
    j = features.join(emb, "acct", "left").withColumn("gnn_feat", F.coalesce("gnn_feat", zeros))
    return j.select(*features.columns, *[F.col("gnn_feat")[i].alias(c) for i, c in enumerate(embedding_columns(cfg))])


def _model_stage(spark: SparkSession, data_dir: str, cfg: RiskConfig, design_features: DataFrame, name: str):
    path = stage_key(spark, name, data_dir, cfg)
    split_path = path + "-split"
    if stage_exists(spark, split_path) and stage_exists(spark, path + "/trees"):
        model = BoostedTrees.load(spark, path)
        split = spark.read.parquet(split_path)
        columns = M.feature_columns(design_features)
        design = keep(M.assemble(design_features, columns).select("acct", "label", "features"))
        return MJ.FittedDetector(model, columns, design, split, M.class_weight(split))
    fit = MJ.fit_detector(design_features, cfg)
    tmp = f"{path}.part-{uuid.uuid4().hex[:8]}"
    fit.model.save(spark, tmp)
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(tmp)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.rename(src, jvm.org.apache.hadoop.fs.Path(path))
    fit.split.write.mode("overwrite").parquet(split_path)
    return fit


def detection_features(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The staged feature table with category counts, from the staged ledger of allowed transfers."""
    inputs = load_inputs(spark, data_dir)
    allowed = staged_table(spark, "allowed_ledger", data_dir,
                           lambda: C.leakage_cutoff(inputs.transfers, inputs.alerts, cfg), cfg)

    def build_features():
        vocab = PR.collect_vocabulary(allowed)
        return FE.keyed_by_account(FE.feature_table(allowed, inputs.alerts, cfg, vocabulary=vocab))

    return staged_table(spark, "feature_table", data_dir, build_features, cfg)


def detection_stages(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG,
                     with_embeddings: bool = True):
    """Stages 1-5; returns the fitted detector, validation scores and scoring-list scores."""
    inputs, features = load_inputs(spark, data_dir), detection_features(spark, data_dir, cfg)
    if with_embeddings:
        features = features_with_embeddings(features, node_embeddings(spark, data_dir, cfg), cfg)
    tag = "with_embeddings" if with_embeddings else "without_embeddings"
    fit = _model_stage(spark, data_dir, cfg, features, f"detector_model_{tag}")
    val = staged_table(spark, f"validation_scores_{tag}", data_dir, lambda: MJ.validation_scores(fit), cfg)
    scores = staged_table(spark, f"scoring_scores_{tag}", data_dir,
                          lambda: MJ.scoring_scores(fit, inputs.score_list, features, cfg), cfg)
    return fit, val, scores


def detect_accounts_to(spark: SparkSession, data_dir: str, out_dir: str, run_date: _dt.date,
                       cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the whole flow and write the submission file into ``out_dir``; returns the flags."""
    _, val, scores = detection_stages(spark, data_dir, cfg)
    scores = keep(scores)
    sweep = T.threshold_sweep(spark, scores, cfg)
    f1s = T.f1_at_threshold(spark, T.pr_curve(val), cfg)
    chosen = T.select_threshold(sweep, f1s, scores, cfg)
    flags = keep(T.flag_accounts(scores, chosen).select("line_no", "acct", "label"))
    write_submission(flags, out_dir, run_date)
    return flags


def detect_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flag per scoring line, after writing today's submission under the work folder."""
    return detect_accounts_to(spark, data_dir, job_dir(spark, "submissions", data_dir), _dt.date.today())


def detect_from_deliveries(spark: SparkSession, data_dir: str, run_date: _dt.date | None = None, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """A flag for every delivered scoring line, with the amounts behind it, straight from the delivered CSV files.

    The typed tables and the quarantine of malformed lines are staged; the submission file goes to the lasting folder of
    this job.  A missing file or column stops the job.
    """
    tables = staged_folder(spark, "deliveries", data_dir, lambda folder: ingest_deliveries(table(spark, data_dir, "csv_lines"), folder, cfg), cfg)
    flags = detect_accounts_to(spark, tables, job_dir(spark, "delivered_submissions", data_dir), run_date or _dt.date.today(), cfg)
    sums = {"from_txn_cnt": 0, "from_amt_sum": 0.0, "to_txn_cnt": 0, "to_amt_sum": 0.0}
    lines = table(spark, tables, "score_list").select("file", F.col("file_line_no"), "line_no", "acct")
    found = lines.join(flags.select("line_no", "label"), "line_no").join(detection_features(spark, tables, cfg).select("acct", *sums), "acct", "left")
    return found.fillna(sums).select("file", F.col("file_line_no").alias("line_no"), "acct", *sums, "label")


def detect_accounts_quality(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Validation quality of the detector with and without graph embeddings, on the same split.

    Both detectors are fitted at the same time: a tree takes many short passes, which leave most cores idle.
    """
    def quality(name: str, with_embeddings: bool) -> DataFrame:
        _, val, _ = detection_stages(spark, data_dir, cfg, with_embeddings)
        return MJ.quality_from_scores(val).select(F.lit(name).alias("feature_set"), "val_rows", "val_positives", "base_rate", "pr_auc")
    detection_features(spark, data_dir, cfg)  # staged once, for both
    with ThreadPoolExecutor(2) as pool:
        plain, wide = (pool.submit(inheritable_thread_target(spark)(quality), *which) for which in (("plain", False), ("with_embeddings", True)))
        return plain.result().union(wide.result())


def write_alerts(spark: SparkSession, data_dir: str, run_date: _dt.date | None = None) -> DataFrame:
    """Write the stand-in flags as the dated submission file and return the file read back."""
    flags = MJ.flag_accounts(spark, data_dir).select("line_no", "acct", "label")
    out = job_dir(spark, "write_alerts", data_dir)
    path = write_submission(flags, out, run_date or _dt.date.today())
    return read_submission(spark, path)


def run_summary(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts of one run: inputs, rows kept by the cutoff, classes, subgraph and scoring coverage."""
    i = load_inputs(spark, data_dir)
    screened = C.screen(i.transfers, i.alerts, cfg)
    t = screened.agg(F.count(F.lit(1)).alias("transfer_rows"),
                     F.count_if(~F.col("from_blocked") & ~F.col("to_blocked")).alias("allowed_rows"))
    sub = build_subgraph(i, cfg)
    universe = keep(C.account_universe(sub.allowed))
    labels = C.label_accounts(universe, i.alerts, cfg).agg(
        F.count_if(F.col("label") == 1).alias("positive_accounts"),
        F.count_if(F.col("label") == 0).alias("negative_accounts"))
    scored = i.score_list.join(universe.withColumn("_f", F.lit(True)), "acct", "left").agg(
        F.count(F.lit(1)).alias("score_rows"), F.count_if(F.col("_f").isNull()).alias("scoring_rows_without_features"))
    one = (t.crossJoin(i.alerts.agg(F.count(F.lit(1)).alias("alert_rows")))
           .crossJoin(scored).crossJoin(universe.agg(F.count(F.lit(1)).alias("feature_accounts")))
           .crossJoin(labels)
           .crossJoin(sub.nodes.agg(F.count(F.lit(1)).alias("subgraph_nodes")))
           .crossJoin(sub.edges.agg(F.count(F.lit(1)).alias("subgraph_edges"))))
    metrics = ["transfer_rows", "alert_rows", "score_rows", "allowed_rows", "feature_accounts",
               "positive_accounts", "negative_accounts", "subgraph_nodes", "subgraph_edges",
               "scoring_rows_without_features"]
    return one.select(*[F.col(m).cast("bigint") for m in metrics]).unpivot([], metrics, "metric", "value")


# ---------------------------------------------------------------- classifier jobs (no embeddings)

def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the fitted boosted trees, with the tree count."""
    fit, _, _ = detection_stages(spark, data_dir, with_embeddings=False)
    imp = fit.model.importances().tolist()
    rows = [(i, c, float(v), len(fit.model.trees)) for i, (c, v) in enumerate(zip(M.feature_names(fit.design), imp))]
    return spark.createDataFrame(rows, "position int, feature string, importance double, trees int")


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped positive-class probability per scoring line."""
    _, _, scores = detection_stages(spark, data_dir, with_embeddings=False)
    return scores.select("line_no", "acct", "score")


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation precision-recall area and best F1 against the positive share."""
    _, val, _ = detection_stages(spark, data_dir, with_embeddings=False)
    return MJ.quality_from_scores(val)
