"""Per-transfer expressions on small hand-made rows, including odd values."""


from txnrisk.functions import scalars as S


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_txn_hour_examples(spark):
    times = ["08:59:00", "3:02", "2025-03-01 22:10:05", "23:00:00.50", "2025-03-01T07:00:00", None, "",
             "bad", "25:61:00", "12.30", " 08:00:00", "08:00:00 ", "10:60", "9:05:61", "19:00:00.", "123:00"]
    got = _one(spark, S.txn_hour("t"), [(t,) for t in times], "t string")
    assert got == [8, 3, 22, 23, 7, 12, 12, 12, 12, 12, 12, 12, 12, 12, 12, 12]


def test_off_hours_boundaries(spark):
    got = _one(spark, S.off_hours_flag(S.txn_hour("t")), [("18:59:00",), ("19:00:00",), ("08:59:00",), ("junk",)],
               "t string")
    assert got == [0, 1, 1, 0]


def test_currency_conversion_examples(spark):
    rows = [(100.0, "USD"), (200.0, "EUR"), (10.0, "usd"), (10.0, "TWD "), (10.0, None), (None, "USD"), (5.0, "MYR")]
    got = _one(spark, S.ntd_amount("a", "c"), rows, "a double, c string")
    assert got == [3150.0, 6900.0, 10.0, 10.0, 10.0, None, 5.0]


def test_small_amount_example(spark):
    got = _one(spark, S.small_txn_flag(S.ntd_amount("a", "c")), [(31.7, "USD"), (1000.0, "TWD"), (None, "TWD")],
               "a double, c string")
    assert got == [1, 0, 0]


def test_cross_bank_nulls_differ(spark):
    rows = [("01", "01"), ("01", "02"), (None, "01"), (None, None)]
    assert _one(spark, S.cross_bank_flag("a", "b"), rows, "a string, b string") == [0, 1, 1, 1]


def test_risk_lookups(spark):
    rows = [("CNY",), ("MMK",), ("usd",), (None,)]
    assert _one(spark, S.currency_risk_score("c"), rows, "c string") == [8.5, 9.0, 1.0, 1.0]
    assert _one(spark, S.high_risk_currency_flag("c"), rows, "c string") == [1, 1, 0, 0]
    ch = [("ATM(1)",), ("行動銀行(3)",), ("1",), (None,)]
    assert _one(spark, S.channel_risk_score("c"), ch, "c string") == [2.0, 1.5, 0.5, 0.5]


def test_offset_to_date(spark):
    got = _one(spark, S.offset_to_date("o"), [(0,), (31,), (None,)], "o int")
    assert [str(d) if d else None for d in got] == ["2025-01-01", "2025-02-01", None]
