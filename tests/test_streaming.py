"""Streams resume from their checkpoint without losing or repeating rows."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same, rows_of
from tests.conftest import duck, sf_dir
from txnrisk.plans.graph_sql import STREAM_ACCOUNT_PROFILES_SQL, STREAM_STRUCTURING_ALERTS_SQL
from txnrisk.streaming import jobs as SJ
from txnrisk.streaming.keyed import KeyedTable


def _split_copy(spark, src, dst, parts=3):
    """Copy the ledger into several files so that a stream sees several micro-batches."""
    os.makedirs(dst, exist_ok=True)
    whole = pq.read_table(f"{src}/transfers.parquet")
    step = -(-whole.num_rows // parts)
    for p in range(parts):
        pq.write_table(whole.slice(p * step, step), f"{dst}/transfers.parquet.{p}")
    return whole.num_rows


def test_ingest_restart_is_exactly_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    n = _split_copy(spark, sf_dir("sf0.01"), src)
    table, ck = os.path.join(work, "ledger"), os.path.join(work, "ck")
    SJ.ingest_transfers(spark, SJ.parquet_stream(spark, src, "transfers"), table, ck)
    first = spark.read.parquet(table).count()
    SJ.ingest_transfers(spark, SJ.parquet_stream(spark, src, "transfers"), table, ck)
    assert spark.read.parquet(table).count() == first == n


def test_profiles_hold_one_row_per_key_after_every_batch(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    _split_copy(spark, sf_dir("sf0.01"), src)
    alerts = spark.read.parquet(f"{sf_dir('sf0.01')}/alerts.parquet")
    table, rows = SJ.profile_table(spark, f"{work}/profiles"), []

    def fold(batch, number, merge=table.fold):
        merge(batch, number)
        now = table.read()
        rows.append((now.count(), now.select("acct", "side").distinct().count()))
    monkeypatch.setattr(table, "fold", fold)
    SJ.merge_stream(SJ.allowed_legs(SJ.parquet_stream(spark, src, "transfers"), alerts), table, SJ.side_totals, f"{work}/ck")
    assert len(rows) == 3 and all(n == keys > 0 for n, keys in rows)
    # The folders of one version and the last state: nothing piles up.
    assert len([f for f in os.listdir(f"{work}/profiles") if not f.startswith(".")]) <= 4
    got = table.read().select("acct", "side", "rows", "txn_cnt", "amt_sum", "last_day")
    assert_same(rows_of(got), duck(sf_dir("sf0.01")).execute(STREAM_ACCOUNT_PROFILES_SQL).fetchall())


def test_keyed_table_merges_a_repeated_batch_once(spark, tmp_path):
    table = lambda: KeyedTable(spark, f"{tmp_path}/t", ["k"], {"n": F.sum("n")}, F.floor(F.col("k") / 10))
    batch = lambda *rows: spark.createDataFrame(rows, "k int, n long")
    assert table().fold(batch((1, 1), (12, 1), (1, 2)), 0) == [0, 1]
    table().fold(batch((1, 1), (12, 1), (1, 2)), 0)  # repeated after a stop
    untouched = {f for f in os.listdir(tmp_path / "t") if f.startswith("batch-0")}
    table().fold(batch((15, 5)), 1)
    table().fold(batch(), 2)
    assert sorted(map(tuple, table().read().collect())) == [(1, 3), (12, 1), (15, 5)]
    assert sorted(map(tuple, table().read([0]).collect())) == [(1, 3)] and table().read([7]).count() == 0
    assert untouched <= set(os.listdir(tmp_path / "t"))


def test_structuring_alerts_do_not_depend_on_arrival(spark, tmp_path):
    """Rows in random order over several files, and a stop before the last ones arrive."""
    whole = pq.read_table(f"{sf_dir('sf0.01')}/transfers.parquet")
    whole = whole.take(np.random.default_rng(3).permutation(whole.num_rows))
    os.makedirs(tmp_path / "in")
    sizes = [0, 5000, 9000, whole.num_rows - 500, whole.num_rows]
    write = lambda i: pq.write_table(whole.slice(sizes[i], sizes[i + 1] - sizes[i]), f"{tmp_path}/in/transfers.parquet.{i}")
    for i in range(3):
        write(i)
    watch = lambda: SJ.watch_structuring(SJ.parquet_stream(spark, f"{tmp_path}/in", "transfers"), f"{tmp_path}/out").read()
    first = {(r.acct, r.txn_date) for r in watch().collect()}
    write(3)
    got = watch().select("acct", "txn_date", "found.senders", "found.transfers", "found.ntd_sum")
    want = duck(sf_dir("sf0.01")).execute(STREAM_STRUCTURING_ALERTS_SQL).fetchall()
    assert_same(rows_of(got), want)
    assert first <= {r[:2] for r in want} and len(want) > 20
    assert_same(rows_of(SJ.stream_structuring_alerts(spark, sf_dir("sf0.01"))), want)


def test_daily_volume_counts_every_late_row(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in", "transfers.parquet")
    os.makedirs(src)
    # Made up for the test: days arrive in falling order, far behind the first file.
    for i, day in enumerate((120, 60, 1)):
        row = spark.createDataFrame([("a", "b", 10.0, day, "08:00:00", "TWD", "API")],
                                    "from_acct string, to_acct string, txn_amt double, txn_date int, txn_time string, currency_type string, channel_type string")
        row.toPandas().astype({"txn_date": "int32"}).to_parquet(f"{src}/part-{i}.parquet")
    first = SJ.stream_daily_channel_volume(spark, f"{work}/in")
    assert sorted((r.txn_date, r.transfers) for r in first.collect()) == [(1, 1), (60, 1), (120, 1)]
    row.toPandas().astype({"txn_date": "int32"}).to_parquet(f"{src}/part-9.parquet")
    again = SJ.stream_daily_channel_volume(spark, f"{work}/in")
    assert sorted((r.txn_date, r.transfers) for r in again.collect()) == [(1, 2), (60, 1), (120, 1)]


def test_many_files_arrive_in_few_batches(spark, tmp_path):
    _split_copy(spark, sf_dir("sf0.001"), tmp_path / "in", parts=12)
    got = SJ.watch_structuring(SJ.parquet_stream(spark, f"{tmp_path}/in", "transfers"), f"{tmp_path}/out").read()
    assert_same(rows_of(got.select("acct", "txn_date", "found.senders", "found.transfers", "found.ntd_sum")),
                duck(sf_dir("sf0.001")).execute(STREAM_STRUCTURING_ALERTS_SQL).fetchall())
    assert len([f for f in os.listdir(f"{tmp_path}/out/_checkpoint/commits") if f.isdigit()]) == 4
