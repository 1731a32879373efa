"""Laws the jobs must keep on the dirty tables: partitions of the ledger, degree sums, block equality."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, rows_of
from tests.conftest import sf_dir
from txnrisk.plans import graph_jobs as GJ
from txnrisk.plans import ledger_jobs as J


@pytest.mark.parametrize("folder", ["odd"])
def test_cutoff_splits_the_ledger(spark, folder):
    d = sf_dir(folder)
    t = spark.read.parquet(f"{d}/transfers.parquet")
    kept = J.leakage_cutoff(spark, d)
    rejected = J.leakage_rejects(spark, d)
    assert kept.count() + rejected.count() == t.count()
    cols = ["from_acct", "to_acct", "txn_date", "txn_amt", "txn_time"]
    both = kept.select(*cols).unionByName(rejected.select(*cols))
    assert both.exceptAll(t.select(*cols)).count() == 0 and t.select(*cols).exceptAll(both).count() == 0


@pytest.mark.parametrize("folder", ["odd"])
def test_degrees_sum_to_edge_count(spark, folder):
    d = sf_dir(folder)
    deg = GJ.node_degrees(spark, d).agg(F.sum("out_degree"), F.sum("in_degree")).collect()[0]
    edges = GJ.induced_subgraph(spark, d).count()
    assert deg[0] == deg[1] == edges


@pytest.mark.parametrize("folder", ["odd"])
def test_wide_table_equals_side_blocks(spark, folder):
    d = sf_dir(folder)
    core = J.account_feature_core(spark, d)
    long = J.side_amount_stats(spark, d).filter("side = 'from'").select(
        "acct", "txn_cnt", "amt_sum", "amt_mean", "amt_std", "hour_mean")
    wide = core.filter("from_txn_cnt > 0 OR from_hour_mean > 0 OR from_small_ratio >= 0").join(
        long.select("acct"), "acct", "left_semi").select(
        "acct", "from_txn_cnt", "from_amt_sum", "from_amt_mean", "from_amt_std", "from_hour_mean")
    assert_same(rows_of(wide), rows_of(long))


@pytest.mark.parametrize("folder", ["odd"])
def test_category_counts_sum_to_side_rows(spark, folder):
    d = sf_dir(folder)
    counts = J.side_category_counts(spark, d).groupBy("acct", "side", "column_name").agg(F.sum("cnt").alias("n"))
    allowed = J.leakage_cutoff(spark, d)
    legs = allowed.select(F.explode(F.array(
        F.struct(F.col("from_acct").alias("acct"), F.lit("from").alias("side"), F.col("channel_type").alias("v")),
        F.struct(F.col("to_acct").alias("acct"), F.lit("to").alias("side"), F.col("channel_type").alias("v")))).alias("l")
    ).select("l.*").filter("acct IS NOT NULL AND v IS NOT NULL").groupBy("acct", "side").count()
    got = counts.filter("column_name = 'channel_type'").select("acct", "side", "n")
    assert_same(rows_of(got), rows_of(legs))


def test_feature_table_ignores_partitioning(spark):
    from txnrisk.operators import cutoff as C
    from txnrisk.operators import features as FE
    from txnrisk.sources.tables import load_inputs

    i = load_inputs(spark, sf_dir("odd"))
    allowed = C.leakage_cutoff(i.transfers, i.alerts)
    a = FE.feature_table(allowed, i.alerts)
    b = FE.feature_table(allowed.repartition(13, "txn_time"), i.alerts.repartition(3))
    assert_same(rows_of(a), rows_of(b))
