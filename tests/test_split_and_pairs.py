"""Stratified split quotas and independence of partitioning; one-way partner example."""

import math

from pyspark.sql import functions as F
from txnrisk.operators import pairs as P


def test_one_way_example(spark):
    # A sends to B, C and itself, and B sends to A: literal 2, directed 1 for A's sent side.
    t = spark.createDataFrame([("A", "B", 1.0), ("A", "C", 1.0), ("A", "A", 1.0), ("B", "A", 1.0), ("A", "B", 2.0)],
                              "from_acct string, to_acct string, txn_amt double").withColumn(
        "currency_type", F.lit("TWD"))
    d = P.directed_pairs(P.pair_table(t))
    got = {(r["acct"], r["side"]): r for r in P.one_way_partners(d).collect()}
    assert got[("A", "from")]["oneway_partners"] == 2 and got[("A", "from")]["oneway_partners_directed"] == 1
    counts = {(r["acct"], r["side"]): r["total_partners"] for r in P.partner_counts(d).collect()}
    assert counts[("A", "from")] == 3 and counts[("A", "to")] == 2
    rec = P.reciprocal_pairs(P.pair_table(t)).collect()
    assert [(r["acct_lo"], r["acct_hi"], r["lo_to_hi"], r["hi_to_lo"]) for r in rec] == [("A", "B", 2, 1)]
