"""Category features with many labels, and with labels that differ only in case or hold dots."""

from txnrisk.operators import features as FE
from txnrisk.operators import graph as G
from txnrisk.operators import profiles as PR
from txnrisk.sources.tables import typed_alerts, typed_ledger

LEDGER = "from_acct string, to_acct string, txn_amt double, txn_date int, txn_time string, currency_type string, channel_type string"


def test_any_number_and_spelling_of_labels(spark):
    labels = ["API", "api", "v1.2", *(f"label {i:03}" for i in range(300))]
    ledger = typed_ledger(spark.createDataFrame([("a", "b", 1.0, 1, "08:00", "TWD", x) for x in labels], LEDGER))
    vocabulary = PR.collect_vocabulary(ledger)
    assert vocabulary["channel_type"] == sorted(labels)
    alerts = typed_alerts(spark.createDataFrame([], "acct string, event_date int, line_no long"))
    row = {r.acct: r for r in FE.feature_table(ledger, alerts, vocabulary=vocabulary).collect()}["a"]
    counts = {x.feature: x.cnt for x in row.category_counts}
    assert [counts[f"from_channel_type={x}"] for x in labels] == [1] * len(labels)
    edges = ledger.withColumnRenamed("txn_amt", "txn_amt_ntd")
    assert {len(r.edge_attr) for r in G.edge_attributes(edges, vocabulary["channel_type"]).collect()} == {len(labels) + 1}
