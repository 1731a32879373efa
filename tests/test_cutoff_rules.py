"""Alert-list rules on hand-made rows: the latest line wins, even with a null date."""

from pyspark.sql import functions as F

from txnrisk.operators import cutoff as C

# Made-up accounts and alert lines for the test.
ALERTS = [("a", 10, 1), ("a", None, 2), ("b", 5, 3), ("b", 7, 4), ("c", None, 5), ("d", 3, 6)]
TRANSFERS = [("a", "x", 50), ("b", "x", 6), ("b", "x", 7), ("x", "d", 2), ("x", "d", 3), ("x", "d", None),
             ("x", None, None), ("y", "z", None)]


def _frames(spark):
    alerts = spark.createDataFrame(ALERTS, "acct string, event_date int, line_no long")
    t = spark.createDataFrame(TRANSFERS, "from_acct string, to_acct string, txn_date int")
    return alerts, t


def test_latest_line_sets_the_cutoff(spark):
    alerts, _ = _frames(spark)
    got = {r["acct"]: (r["lines"], r["cutoff_offset"]) for r in C.alert_cutoffs(alerts).collect()}
    assert got == {"a": (2, None), "b": (2, 7), "c": (1, None), "d": (1, 3)}
    dup = {r["acct"]: (r["first_event_date"], r["last_event_date"], r["dates_differ"])
           for r in C.duplicate_alerts(alerts).collect()}
    assert dup == {"a": (10, None, True), "b": (5, 7, True)}


def test_screen_keeps_strictly_earlier_transfers(spark):
    alerts, t = _frames(spark)
    kept = {tuple(r) for r in C.leakage_cutoff(t, alerts).collect()}
    # a has no cutoff (latest line undated); b's cutoff is 7; d's is 3; null dates drop only near a cutoff.
    assert kept == {("a", "x", 50), ("b", "x", 6), ("x", "d", 2), ("x", None, None), ("y", "z", None)}
    rej = C.leakage_rejects(t.withColumns({"txn_amt": F.lit(1.0), "txn_time": F.lit("10:00")}), alerts)
    assert {(r["from_acct"], r["to_acct"], r["txn_date"], r["from_blocked"], r["to_blocked"]) for r in rej.collect()} == \
        {("b", "x", 7, True, False), ("x", "d", 3, False, True), ("x", "d", None, False, True)}
