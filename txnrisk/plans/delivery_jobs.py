"""Jobs over the raw CSV deliveries (the ``csv_lines`` table of a data folder).

Signature ``job(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import run_dir
from txnrisk.sources import deliveries as D
from txnrisk.sources.tables import table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "csv_lines").select("file", "line_no", "line")


def load_transfers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed ledger and the quarantine of the transfer files, and return the ledger."""
    lines = _lines(spark, data_dir).filter(D.base_name(F.col("file")).startswith(D.TRANSFER_PREFIX))
    out = run_dir(spark, "transfer_deliveries")
    D.load_transfers_csv(lines).write.parquet(f"{out}/transfers")
    D.reject_malformed_lines(lines).write.parquet(f"{out}/rejected_lines")
    return spark.read.parquet(f"{out}/transfers")


def load_alerts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed alert lines; the alert files' malformed lines go to a quarantine table first."""
    lines = _lines(spark, data_dir)
    alerts = D.load_alerts_csv(lines)
    out = run_dir(spark, "alert_deliveries")
    D.reject_malformed_lines(lines.filter(F.col("file").endswith(D.ALERT_SUFFIX))).write.parquet(f"{out}/rejected_lines")
    return alerts


def load_score_list_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.load_score_list_csv(_lines(spark, data_dir))


def reject_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of malformed delivered lines and return it."""
    out = f"{run_dir(spark, 'quarantine')}/rejected_lines"
    D.reject_malformed_lines(_lines(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)
