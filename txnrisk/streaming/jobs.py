"""Structured Streaming versions of ingestion, the leakage screen and the running profiles.

Sources are Parquet folders read with ``readStream``; sinks are Parquet tables under a run folder.
Exactly-once output comes from the checkpoint plus idempotent writes:

* append-only results use the file sink, whose commit log makes a restarted query skip files it
  already wrote;
* keyed results (profiles, daily volumes, cutoffs, alerts) are tables with one row per key, into which
  every micro-batch is merged once (``streaming.keyed``).

Each job function takes ``(spark, data_dir)``, runs the stream to the end of the available input
(``availableNow``) and returns the resulting table.  Its tables and checkpoint have a lasting folder for
each data folder, so the next run goes on with the files that arrived since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, LEDGER_COLUMNS, RiskConfig
from txnrisk.functions import scalars as S
from txnrisk.operators import cutoff as C
from txnrisk.session import job_dir
from txnrisk.sources.tables import typed_alerts, typed_ledger
from txnrisk.streaming.keyed import KeyedTable


def parquet_stream(spark: SparkSession, folder: str, name: str, batches: int = 4) -> DataFrame:
    """Stream ``{folder}/{name}.parquet*``, files or folders of part files, in arrival order.

    The files are dealt to ``batches`` micro-batches at most.  A batch writes the rows that it changes anew,
    so one batch a file would make the work grow with the square of the number of files.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet*"
    there = spark.read.parquet(path)
    return (spark.readStream.schema(there.schema)
            .option("maxFilesPerTrigger", max(1, -(-len(there.inputFiles()) // batches))).parquet(path))


def normalised(transfers: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ledger with NTD amount, hour of day and calendar day."""
    t = typed_ledger(transfers)
    return t.select(*LEDGER_COLUMNS,
                    S.ntd_amount("txn_amt", "currency_type", cfg).alias("txn_amt_ntd"),
                    S.txn_hour("txn_time", cfg).alias("txn_hour"),
                    S.offset_to_date("txn_date", cfg).alias("txn_day"))


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(df: DataFrame, table: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table; a restart with the same checkpoint resumes exactly once."""
    q = (df.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    run_to_end(q)


def merge_stream(rows: DataFrame, table: KeyedTable, totals: Callable[[DataFrame], DataFrame], checkpoint: str) -> None:
    """Keep ``table`` up to date with a stream: each micro-batch's ``totals`` are merged into it once."""
    q = (rows.writeStream.foreachBatch(lambda batch, number: table.fold(totals(batch), number) and None)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)


def ingest_transfers(spark: SparkSession, source: DataFrame, table: str, checkpoint: str,
                     cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    append_stream(normalised(source, cfg), table, checkpoint)
    return spark.read.parquet(table)


def stream_ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_ingest_transfers", data_dir)
    return ingest_transfers(spark, parquet_stream(spark, data_dir, "transfers"), f"{out}/ledger", f"{out}/_checkpoint")


def screen_stream(spark: SparkSession, source: DataFrame, alerts: DataFrame, allowed_table: str,
                  quarantine_table: str, checkpoint: str, cfg: RiskConfig = DEFAULT_CONFIG) -> None:
    """Route arriving transfers to the allowed ledger or the quarantine by the current cutoffs.

    The cutoff table is read once at start and broadcast into the stream-static join.
    """
    screened = C.screen(typed_ledger(source), alerts, cfg)
    ok = ~F.col("from_blocked") & ~F.col("to_blocked")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(ok).select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{allowed_table}/batch_id={batch_id}")
        batch.filter(~ok).select(*LEDGER_COLUMNS, "from_blocked", "to_blocked").write.mode("overwrite").parquet(
            f"{quarantine_table}/batch_id={batch_id}")
        batch.unpersist()

    q = (screened.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def stream_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_leakage_screen", data_dir)
    alerts = typed_alerts(spark.read.parquet(f"{data_dir}/alerts.parquet"))
    screen_stream(spark, parquet_stream(spark, data_dir, "transfers"), alerts,
                  f"{out}/allowed", f"{out}/quarantine", f"{out}/_checkpoint")
    cols = ["from_acct", "to_acct", "txn_date", "txn_amt", "txn_time"]
    allowed = spark.read.parquet(f"{out}/allowed").select(*cols, F.lit(True).alias("allowed"))
    rejected = spark.read.parquet(f"{out}/quarantine").select(*cols, F.lit(False).alias("allowed"))
    return allowed.unionByName(rejected)


def allowed_legs(source: DataFrame, alerts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both sides of every arriving transfer that the current cutoffs allow."""
    allowed = C.leakage_cutoff(typed_ledger(source), alerts, cfg)
    return allowed.select(
        F.explode(F.array(F.struct(F.col("from_acct").alias("acct"), F.lit("from").alias("side")),
                          F.struct(F.col("to_acct").alias("acct"), F.lit("to").alias("side")))).alias("leg"),
        S.ntd_amount("txn_amt", "currency_type", cfg).alias("ntd"), "txn_date",
    ).select("leg.*", "ntd", "txn_date").filter(F.col("acct").isNotNull())


def side_totals(legs: DataFrame) -> DataFrame:
    return legs.groupBy("acct", "side").agg(
        F.count(F.lit(1)).alias("rows"), F.count("ntd").alias("txn_cnt"),
        F.coalesce(F.sum("ntd"), F.lit(0.0)).alias("amt_sum"), F.max("txn_date").alias("last_day"))


def profile_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["acct", "side"], {
        "rows": F.sum("rows"), "txn_cnt": F.sum("txn_cnt"), "amt_sum": F.sum("amt_sum"), "last_day": F.max("last_day")})


def stream_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running profile of allowed transfers, one row per account and side after every batch."""
    out = job_dir(spark, "stream_account_profiles", data_dir)
    alerts = typed_alerts(spark.read.parquet(f"{data_dir}/alerts.parquet"))
    table = profile_table(spark, f"{out}/profiles")
    merge_stream(allowed_legs(parquet_stream(spark, data_dir, "transfers"), alerts), table, side_totals, f"{out}/_checkpoint")
    return table.read().select("acct", "side", "rows", "txn_cnt", "amt_sum", "last_day")


def daily_channel_totals(transfers: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and channel: transfers and NTD volume.  Every dated row counts, however late it arrives."""
    t = typed_ledger(transfers).filter(F.col("txn_date").isNotNull())
    return t.groupBy("txn_date", "channel_type").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum(S.ntd_amount("txn_amt", "currency_type", cfg)), F.lit(0.0)).alias("ntd_sum"))


def stream_daily_channel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume per channel.  The rows of a month share a bucket, so that old months are not written again."""
    out = job_dir(spark, "stream_daily_channel_volume", data_dir)
    table = KeyedTable(spark, f"{out}/daily", ["txn_date", "channel_type"], {"transfers": F.sum("transfers"), "ntd_sum": F.sum("ntd_sum")},
                       bucket=F.floor(F.col("txn_date") / 30))
    merge_stream(parquet_stream(spark, data_dir, "transfers"), table, daily_channel_totals, f"{out}/_checkpoint")
    return table.read().select("txn_date", "channel_type", "transfers", "ntd_sum")


def latest_alert_lines(alerts: DataFrame) -> DataFrame:
    return typed_alerts(alerts).groupBy("acct").agg(
        F.count(F.lit(1)).alias("lines"), F.max(F.struct("line_no", "event_date")).alias("latest"))


def stream_alert_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cutoff of every alerted account by its latest line so far."""
    out = job_dir(spark, "stream_alert_cutoffs", data_dir)
    table = KeyedTable(spark, f"{out}/cutoffs", ["acct"], {"lines": F.sum("lines"), "latest": F.max("latest")})
    merge_stream(parquet_stream(spark, data_dir, "alerts"), table, latest_alert_lines, f"{out}/_checkpoint")
    day = F.col("latest.event_date")
    return table.read().select("acct", "lines", day.alias("cutoff_offset"), S.offset_to_date(day).alias("cutoff_day"))


# ---------------------------------------------------------------- structuring

def small_receipts(transfers: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Small transfers between two accounts, summed by receiver, day and sender."""
    ntd = S.ntd_amount("txn_amt", "currency_type", cfg)
    small = typed_ledger(transfers).select(F.col("to_acct").alias("acct"), "txn_date", F.col("from_acct").alias("sender"), ntd.alias("ntd"))
    small = small.where(F.col("txn_date").isNotNull() & (F.col("acct") != F.col("sender")) & (F.col("ntd") < cfg.small_amount_ntd))
    return small.groupBy("acct", "txn_date", "sender").agg(F.count(F.lit(1)).alias("transfers"), F.sum("ntd").alias("ntd_sum"))


def crowded_weeks(receipts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days on which an account has collected from ``structuring_senders`` senders or more within a week.

    A sender is present from each of its days until a week later or its next day.  Summing arrivals and
    departures by day gives the distinct senders of every window, so that a busy account reaches the last
    window as one row per day.
    """
    days = cfg.structuring_days
    following = F.lead("txn_date").over(Window.partitionBy("acct", "sender").orderBy("txn_date"))
    receipts = receipts.withColumn("leaves", F.least(F.col("txn_date") + days, following))
    moves = receipts.select("acct", F.explode(F.array(
        F.struct("txn_date", F.lit(1).alias("present"), "transfers", "ntd_sum"),
        F.struct(F.col("leaves").alias("txn_date"), F.lit(-1).alias("present"), F.lit(0).cast("long").alias("transfers"), F.lit(0.0).alias("ntd_sum")))).alias("move"))
    by_day = moves.groupBy("acct", "move.txn_date").agg(
        F.sum("move.present").alias("present"), F.sum("move.transfers").alias("transfers"), F.sum("move.ntd_sum").alias("ntd_sum"))
    so_far = Window.partitionBy("acct").orderBy("txn_date")
    week = so_far.rangeBetween(1 - days, 0)
    return by_day.select("acct", "txn_date", F.sum("present").over(so_far).alias("senders"), F.sum("transfers").over(week).alias("in_week"),
                         F.sum("ntd_sum").over(week).alias("ntd_sum"), "transfers").where(
        (F.col("transfers") > 0) & (F.col("senders") >= cfg.structuring_senders)).select(
        "acct", "txn_date", "senders", F.col("in_week").alias("transfers"), "ntd_sum")


def watch_structuring(source: DataFrame, folder: str, cfg: RiskConfig = DEFAULT_CONFIG) -> KeyedTable:
    """Keep the table of structuring alerts under ``folder`` up to date with arriving transfers.

    Receipts are stored by week.  A batch reads only the weeks that its own rows can change, however late
    they are, and replaces the alerts of those days.  Amounts may be negative, so the latest batch counts,
    not the largest sum.
    """
    spark, days = source.sparkSession, cfg.structuring_days
    week = F.floor(F.col("txn_date") / days)
    receipts = KeyedTable(spark, f"{folder}/receipts", ["acct", "txn_date", "sender"],
                          {"transfers": F.sum("transfers"), "ntd_sum": F.sum("ntd_sum")}, week)
    alerts = KeyedTable(spark, f"{folder}/alerts", ["acct", "txn_date"], {"found": F.max("found")}, week)

    def update(batch: DataFrame, number: int) -> None:
        new = small_receipts(batch, cfg).persist()
        weeks = receipts.fold(new, number)
        near = receipts.read(sorted({w + i for w in weeks for i in (-1, 0, 1)}))
        changed = new.groupBy("acct").agg(F.min("txn_date").alias("low"), (F.max("txn_date") + days - 1).alias("high"))
        own = near.join(changed, "acct").where(F.col("txn_date").between(F.col("low") - days + 1, F.col("high")))
        found = crowded_weeks(own.select(near.columns), cfg).join(changed, "acct").where(F.col("txn_date").between(F.col("low"), F.col("high")))
        alerts.fold(found.select("acct", "txn_date", F.struct(F.lit(number).alias("batch"), "senders", "transfers", "ntd_sum").alias("found")), number)
        new.unpersist()

    run_to_end(source.writeStream.foreachBatch(update).option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start())
    return alerts


def stream_structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that collect small amounts from many senders within a week, by the last day of the week."""
    alerts = watch_structuring(parquet_stream(spark, data_dir, "transfers"), job_dir(spark, "stream_structuring_alerts", data_dir))
    return alerts.read().select("acct", "txn_date", "found.senders", "found.transfers", "found.ntd_sum")
