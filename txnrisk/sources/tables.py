"""Readers for the ledger tables.

``load_inputs`` reads the three inputs of the flow from a folder of Parquet tables and casts them to
the canonical schema.  Any other DataFrame with the same columns (for instance the typed ledger
written by ``sources.deliveries``) can be used in their place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import LEDGER_COLUMNS, OPTIONAL_COLUMN_DEFAULTS
from txnrisk.functions.scalars import ntd_amount

LEDGER_TYPES = {
    "from_acct": "string", "from_acct_type": "string", "to_acct": "string", "to_acct_type": "string",
    "is_self_txn": "string", "txn_amt": "double", "txn_date": "int", "txn_time": "string",
    "currency_type": "string", "channel_type": "string",
}

REQUIRED_LEDGER = ("from_acct", "to_acct", "txn_amt", "txn_date", "txn_time")


@dataclass
class Inputs:
    transfers: DataFrame
    alerts: DataFrame
    score_list: DataFrame


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_columns(df: DataFrame) -> DataFrame:
    """Add absent optional ledger columns as constants; present columns, nulls included, stay."""
    missing = {c: F.lit(v) for c, v in OPTIONAL_COLUMN_DEFAULTS.items() if c not in df.columns}
    if missing:
        df = df.withColumns(missing)
    return df


def typed_ledger(df: DataFrame) -> DataFrame:
    """Check required columns, supply optional ones and cast to the canonical ledger schema.

    Some deliveries name the currency only in ``currency`` (``fx_currency`` once ingested).  It counts
    for the amount but not for currency risk, so such amounts are converted to TWD here and keep a null
    ``currency_type``, which converts at 1.
    """
    absent = [c for c in REQUIRED_LEDGER if c not in df.columns]
    if absent:
        raise ValueError(f"ledger lacks required columns: {absent}")
    paid_in = "fx_currency" if "fx_currency" in df.columns else "currency"
    if "currency_type" not in df.columns:
        df = df.withColumn("currency_type", F.lit(None).cast("string"))
    elif paid_in == "currency":
        paid_in = None
    if paid_in in df.columns:
        converted = ntd_amount(F.col("txn_amt").cast("double"), paid_in)
        df = df.withColumn("txn_amt", F.when(F.col("currency_type").isNull(), converted).otherwise(F.col("txn_amt")))
    df = default_columns(df)
    return df.select(*[F.col(c).cast(LEDGER_TYPES[c]).alias(c) for c in LEDGER_COLUMNS])


def typed_alerts(df: DataFrame) -> DataFrame:
    if "acct" not in df.columns:
        raise ValueError("alert list lacks the acct column")
    if "event_date" not in df.columns:
        df = df.withColumn("event_date", F.lit(None).cast("int"))
    if "line_no" not in df.columns:
        df = df.withColumn("line_no", F.monotonically_increasing_id())
    return df.select(F.col("acct").cast("string"), F.col("event_date").cast("int"),
                     F.col("line_no").cast("long"))


def typed_score_list(df: DataFrame) -> DataFrame:
    if "acct" not in df.columns:
        raise ValueError("scoring list lacks the acct column")
    if "line_no" not in df.columns:
        df = df.withColumn("line_no", F.monotonically_increasing_id())
    return df.select(F.col("acct").cast("string"), F.col("line_no").cast("long"))


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read ``transfers``, ``alerts`` and ``score_list`` from a folder of Parquet tables."""
    return Inputs(
        transfers=typed_ledger(table(spark, data_dir, "transfers")),
        alerts=typed_alerts(table(spark, data_dir, "alerts")),
        score_list=typed_score_list(table(spark, data_dir, "score_list")),
    )
