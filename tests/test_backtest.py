"""Snapshots know nothing of later days, and the backtest counts what its snapshots hold."""

from dataclasses import replace

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from txnrisk.config import DEFAULT_CONFIG
from txnrisk.plans import backtest
from txnrisk.sources.tables import Inputs, load_inputs

CFG = replace(DEFAULT_CONFIG, gbt_trees=10)


def test_later_transfers_and_alerts_change_no_feature(spark):
    now = load_inputs(spark, sf_dir("sf0.001"))
    early = now.transfers.where("txn_date < 61")
    busy = [r.acct for r in early.groupBy(F.col("from_acct").alias("acct")).count().orderBy(F.desc("count"), "acct").limit(40).collect()]
    alerts = now.alerts.where(F.col("event_date") < 61).unionByName(spark.createDataFrame([(a, 61 + i, 10_000 + i) for i, a in enumerate(busy)], now.alerts.schema))
    known = backtest.snapshot(Inputs(early, alerts, now.score_list), 61)
    # Made up for the test: every later transfer twice, and alerts on later days for other accounts.
    other = [r.acct for r in known.where("label = 0").select("acct").orderBy("acct").limit(40).collect()]
    later = alerts.unionByName(spark.createDataFrame([(a, 95, 20_000 + i) for i, a in enumerate(other)], now.alerts.schema))
    then = backtest.snapshot(Inputs(now.transfers.union(now.transfers.where("txn_date >= 61")), later, now.score_list), 61)
    order = lambda df: {r.acct: tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()}
    assert order(known) == order(then)
    labels = {r.acct: r.label for r in known.select("acct", "label").collect()}
    assert {labels[a] for a in busy[:30] if a in labels} == {1} and {labels[a] for a in busy[30:] if a in labels} == {0}


def test_accounts_alerted_before_are_no_candidates(spark, tmp_path):
    rows = [(a, "shop", 5.0, day, "08:00") for a in "abcde" for day in (1, 70)] + [("late", "shop", 5.0, 61, "08:00")]
    transfers = spark.createDataFrame(rows, "from_acct string, to_acct string, txn_amt double, txn_date int, txn_time string")
    alerts = spark.createDataFrame([("a", 60, 1), ("b", 61, 2), ("c", 90, 3), ("d", 91, 4), ("e", None, 5)], "acct string, event_date int, line_no long")
    transfers.write.parquet(f"{tmp_path}/transfers.parquet")
    alerts.write.parquet(f"{tmp_path}/alerts.parquet")
    alerts.select("acct", "line_no").write.parquet(f"{tmp_path}/score_list.parquet")
    found = backtest.snapshot(load_inputs(spark, str(tmp_path)), 61)
    assert {r.acct: r.label for r in found.collect()} == {"b": 1, "c": 1, "d": 0, "shop": 0}


def test_one_row_of_results(spark):
    d = sf_dir("sf0.01")
    row = backtest.forward_backtest(spark, d, CFG).collect()
    assert len(row) == 1
    row, inputs = row[0], load_inputs(spark, d)
    for name, day in (("train", 61), ("test", 91)):
        labels = backtest.snapshot(inputs, day).agg(F.count("*"), F.sum("label")).first()
        assert (row[f"{name}_accounts"], row[f"{name}_positives"]) == tuple(labels)
    assert 0 <= row.pr_auc <= 1 and 0 <= row.hits_170 <= min(170, row.test_positives)
    assert row.test_positives < 20 or row.train_positives < 20 or row.pr_auc >= 2 * row.test_positives / row.test_accounts
