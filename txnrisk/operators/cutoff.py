"""Alert cutoffs and the leakage screen.

An account's cutoff is the event date on its latest alert line.  A transfer is allowed only when it
happened strictly before the cutoff of both its sender and its receiver, so that no feature is
computed from activity on or after the day an account was flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.scalars import offset_to_date


def alert_cutoffs(alerts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per alerted account: number of lines, and the date of its latest line.

    ``max(struct(line_no, event_date))`` picks the latest line even when its date is null, and it
    aggregates partially before the shuffle.
    """
    latest = F.max(F.struct("line_no", "event_date"))
    return (
        alerts.groupBy("acct")
        .agg(F.count(F.lit(1)).alias("lines"), latest["event_date"].alias("cutoff_offset"))
        .withColumn("cutoff_day", offset_to_date("cutoff_offset", cfg))
    )


def duplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Accounts listed more than once, with the dates of their first and last lines."""
    return (
        alerts.groupBy("acct")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min(F.struct("line_no", "event_date"))["event_date"].alias("first_event_date"),
            F.max(F.struct("line_no", "event_date"))["event_date"].alias("last_event_date"),
        )
        .filter(F.col("lines") >= 2)
        .withColumn("dates_differ", ~F.col("first_event_date").eqNullSafe(F.col("last_event_date")))
    )


def _dated_cutoffs(alerts: DataFrame) -> DataFrame:
    return alert_cutoffs(alerts).filter(F.col("cutoff_offset").isNotNull()).select("acct", "cutoff_offset")


def screen(transfers: DataFrame, alerts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every transfer with its endpoints' cutoff offsets and whether each endpoint blocks it.

    The cutoff table has one row per dated alerted account.  It is broadcast when its row count is
    under the configured limit, so the ledger is never shuffled for the screen; above the limit two
    shuffle joins are used and adaptive execution splits hub accounts.
    """
    cuts = _dated_cutoffs(alerts)
    n = cuts.count()
    side = F.broadcast(cuts) if n <= cfg.broadcast_row_limit else cuts
    f = side.select(F.col("acct").alias("_f_acct"), F.col("cutoff_offset").alias("from_cut"))
    t = side.select(F.col("acct").alias("_t_acct"), F.col("cutoff_offset").alias("to_cut"))
    joined = (
        transfers.join(f, transfers["from_acct"] == f["_f_acct"], "left")
        .join(t, F.col("to_acct") == t["_t_acct"], "left")
        .drop("_f_acct", "_t_acct")
    )
    d = F.col("txn_date")
    return joined.withColumns({
        "from_blocked": F.col("from_cut").isNotNull() & (d.isNull() | (d >= F.col("from_cut"))),
        "to_blocked": F.col("to_cut").isNotNull() & (d.isNull() | (d >= F.col("to_cut"))),
    })


def attach_alert_dates(transfers: DataFrame, alerts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    s = screen(transfers, alerts, cfg)
    return s.select(
        "from_acct", "to_acct", "txn_date",
        offset_to_date("from_cut", cfg).alias("from_event"),
        offset_to_date("to_cut", cfg).alias("to_event"),
    )


def leakage_cutoff(transfers: DataFrame, alerts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The allowed transfers: rows made strictly before any cutoff of either endpoint."""
    s = screen(transfers, alerts, cfg)
    return s.filter(~F.col("from_blocked") & ~F.col("to_blocked")).select(*transfers.columns)


def leakage_rejects(transfers: DataFrame, alerts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The removed transfers and which endpoint removed them."""
    s = screen(transfers, alerts, cfg)
    return s.filter(F.col("from_blocked") | F.col("to_blocked")).select(
        "from_acct", "to_acct", "txn_date", "txn_amt", "txn_time", "from_blocked", "to_blocked")


def complete_transfers(allowed: DataFrame) -> DataFrame:
    """Allowed transfers with both a sender and a receiver (input of partner features)."""
    return allowed.filter(F.col("from_acct").isNotNull() & F.col("to_acct").isNotNull())


def account_universe(allowed: DataFrame) -> DataFrame:
    """Distinct non-null senders and receivers of allowed transfers."""
    legs = allowed.select(F.explode(F.array("from_acct", "to_acct")).alias("acct"))
    return legs.filter(F.col("acct").isNotNull()).distinct()


def alerted_accounts(alerts: DataFrame) -> DataFrame:
    return alerts.select("acct").distinct()


def label_accounts(accounts: DataFrame, alerts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """``label`` 1 for accounts on the alert list (any date), else 0; one row per account."""
    flagged = alerted_accounts(alerts).withColumn("_alerted", F.lit(1))
    n = flagged.count()
    side = F.broadcast(flagged) if n <= cfg.broadcast_row_limit else flagged
    return accounts.join(side, "acct", "left").select(
        *accounts.columns, F.coalesce(F.col("_alerted"), F.lit(0)).cast("int").alias("label"))
