"""Delivered CSV lines become the ledger that the feature jobs read."""
from txnrisk.plans.ledger_jobs import account_flow_summary, alert_cutoffs, convert_currency
from txnrisk.sources.tables import table, typed_ledger

HEADER = "from_acct,to_acct,txn_amt,txn_date,txn_time"
# Lines made up for the test.
LINES = [("in/acct_transaction_1.csv", 1, HEADER + ",currency"), ("in/acct_transaction_1.csv", 2, "a,b,10,1,08:00,USD"),
         ("in/acct_transaction_2.csv", 1, HEADER + ",currency_type,currency"), ("in/acct_transaction_2.csv", 2, "c,d,10,1,08:00,JPY,USD"),
         ("in/acct_transaction_2.csv", 3, "e,f,10,1,08:00,,USD"),
         ("in/acct_alert.csv", 1, "acct,event_date"), ("in/acct_alert.csv", 2, "z,5"),
         ("in/acct_predict.csv", 1, "acct"), ("in/acct_predict.csv", 2, "a")]


def test_ledger_with_a_currency_column_only(spark):
    raw = spark.createDataFrame([("a", "b", 10.0, 1, "08:00", "USD")], "from_acct string, to_acct string, txn_amt double, txn_date int, txn_time string, currency string")
    row = typed_ledger(raw).first()
    assert (row["txn_amt"], row["currency_type"]) == (315.0, None)
