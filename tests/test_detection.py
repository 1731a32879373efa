"""The detection job from features to scores, with a small network and few trees."""

from dataclasses import replace
from datetime import date
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from txnrisk import session
from txnrisk.config import DEFAULT_CONFIG
from txnrisk.plans import model_jobs, pipeline
from txnrisk.sources.tables import table

CFG = replace(DEFAULT_CONFIG, gcn_hidden=4, gcn_output=3, gcn_epochs=1, gbt_trees=10)


@pytest.fixture(scope="module")
def stages(spark):
    return pipeline.detection_stages(spark, sf_dir("sf0.001"), CFG)


def test_scores_depend_on_features_alone(spark, stages):
    fit, _, scores = stages
    lines = scores.join(fit.design.select("acct", "features"), "acct", "left")
    assert lines.count() == spark.read.parquet(f"{sf_dir('sf0.001')}/score_list.parquet").count()
    assert lines.where("score is null or score <= 0 or score >= 1").count() == 0
    # Accounts without transfers have no features and share one score.
    groups = lines.groupBy("features").agg(F.count_distinct("score").alias("scores"))
    assert groups.where("scores > 1").count() == 0


def test_validation_quality_beats_the_base_rate(spark):
    # One account in ten is positive, and positives mostly send more than others.
    rows = spark.range(600).selectExpr(
        "cast(id AS string) AS acct", "cast(id % 10 = 0 AS int) AS label",
        "pmod(xxhash64(id), 100) / 100 + if(id % 10 = 0, 0.7, 0) AS sent", "pmod(xxhash64(id, 1), 100) / 100 AS noise")
    quality = model_jobs.quality_from_scores(model_jobs.validation_scores(model_jobs.fit_detector(rows, CFG))).first()
    assert quality["val_positives"] == 12
    assert quality["pr_auc"] >= 2 * quality["base_rate"]


def test_second_run_reads_the_finished_stages(spark, stages, monkeypatch):
    def unwanted(*_):
        raise AssertionError("the model was fitted again")

    monkeypatch.setattr(model_jobs, "fit_detector", unwanted)
    again = pipeline.detection_stages(spark, sf_dir("sf0.001"), CFG)[2]
    assert again.exceptAll(stages[2]).count() == 0


def test_changed_code_makes_new_stages(spark, monkeypatch):
    before = session.stage_key(spark, "features", sf_dir("sf0.001"))
    monkeypatch.setattr(session, "_code_version", lambda: "other")
    assert session.stage_key(spark, "features", sf_dir("sf0.001")) != before


def test_embeddings_are_compared_on_the_same_accounts(spark):
    plain, wide = pipeline.detect_accounts_quality(spark, sf_dir("sf0.001"), CFG).orderBy("feature_set").collect()
    assert (plain.feature_set, wide.feature_set) == ("plain", "with_embeddings")
    assert plain[1:4] == wide[1:4] and plain.val_rows > 0 and 0 <= plain.pr_auc <= 1


def test_compared_detectors_are_fitted_at_the_same_time(spark, monkeypatch):
    both = Barrier(2, timeout=60)

    def stages(spark, data_dir, cfg, with_embeddings):
        both.wait()  # breaks if one waits for the other to end
        return None, spark.createDataFrame([(1, 0.9), (0, 0.1)], "label int, score double"), None

    monkeypatch.setattr(pipeline, "detection_features", lambda *_: None)
    monkeypatch.setattr(pipeline, "detection_stages", stages)
    assert [r.feature_set for r in pipeline.detect_accounts_quality(spark, "", CFG).collect()] == ["plain", "with_embeddings"]
