"""Sketch-based counts stay within their stated error of the exact counts."""

import pytest

from tests.conftest import sf_dir
from txnrisk.operators import pairs as P
from txnrisk.plans import ledger_jobs as J


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_partner_counts(spark, folder):
    d = sf_dir(folder)
    exact = {(r["acct"], r["side"]): r["total_partners"] for r in J.partner_counts(spark, d).collect()}
    approx = {(r["acct"], r["side"]): r["approx_partners"] for r in J.approx_partner_counts(spark, d).collect()}
    assert exact.keys() == approx.keys()
    rel = []
    for k, e in exact.items():
        a = approx[k]
        assert abs(a - e) <= max(1, 0.05 * e), (k, a, e)
        if e == 1:
            assert a == 1
        rel.append(abs(a - e) / e)
    assert sum(rel) / len(rel) <= 0.02


def test_sketches_of_days_merge(spark):
    # 3,000 senders pay one account on each of two days; 1,000 of them on both.  One has an empty name.
    rows = spark.range(6000).selectExpr("if(id = 0, '', cast(id % 5000 AS string)) AS from_acct", "'hub' AS to_acct", "cast(id div 3000 AS int) AS txn_date")
    days = P.partner_sketches(rows, "txn_date")
    by_day = {r.txn_date: r.approx_partners for r in P.approx_partner_counts(days).where("acct = 'hub'").collect()}
    assert by_day == {0: pytest.approx(3000, rel=0.03), 1: pytest.approx(3000, rel=0.03)}
    merged = {(r.acct, r.side): r.approx_partners for r in P.approx_partner_counts(P.merged_sketches(days.union(days))).collect()}
    assert merged.pop(("hub", "to")) == pytest.approx(5001, rel=0.03)
    assert len(merged) == 5001 and set(merged.values()) == {1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_account_count(spark, folder):
    from pyspark.sql import functions as F

    d = sf_dir(folder)
    allowed = J.leakage_cutoff(spark, d)
    legs = allowed.select("txn_date", F.explode(F.array("from_acct", "to_acct")).alias("acct")).filter("acct IS NOT NULL")
    exact = {r["txn_date"]: r["n"] for r in legs.filter("txn_date IS NOT NULL").groupBy("txn_date")
             .agg(F.countDistinct("acct").alias("n")).collect()}
    exact[None] = legs.select("acct").distinct().count()
    got = {r["txn_date"]: r["accounts"] for r in J.approx_account_count(spark, d).collect()}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(got[k] - e) <= (1 if e < 50 else 0.02 * e), (k, got[k], e)
