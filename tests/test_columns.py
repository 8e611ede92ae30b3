"""Column expressions: file names, bar times, time keys and elapsed minutes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxstrength.functions.columns import (
    bar_key,
    bar_timestamp,
    compact_time_key,
    elapsed_minutes,
    pair_from_file_name,
    trading_minutes_before,
)
from fxstrength.operators.quality import trading_minute_at


def test_pair_from_both_naming_styles(spark):
    names = ["DAT_MT_EURUSD_M1_202503.csv", "dat_mt_usdjpy_m1_202503.csv", "EURUSDs.csv", "gbpusds.csv",
             "notes.txt", "EURUSD.csv", None]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r[0] for r in df.select(pair_from_file_name(F.col("f"))).collect()]
    assert got == ["EURUSD", "USDJPY", "EURUSD", "GBPUSD", None, None, None]


def test_bar_timestamp_accepts_only_exact_real_times(spark):
    cases = [
        ("2025.03.04", "09:05", dt.datetime(2025, 3, 4, 9, 5)),
        ("2025.03.04", " 9:05", None),
        ("2025.03.04", "9:5", None),
        ("2025.03.04", "24:00", None),
        ("2025.03.04", "", None),
        ("2025.03.04", "07:3O", None),
        ("2025-03-04", "09:05", None),
        ("2025.02.30", "09:05", None),
        ("2025.3.4", "09:05", None),
        ("04.03.2025", "09:05", None),
        ("2024.02.29", "23:59", dt.datetime(2024, 2, 29, 23, 59)),
    ]
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "d string, t string")
    got = [r[0] for r in df.select(bar_timestamp(F.col("d"), F.col("t"))).collect()]
    assert got == [want for _, _, want in cases]


def test_time_keys_and_text(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 4, 9, 5),)], "ts timestamp").select(
        F.col("ts").cast("timestamp_ntz").alias("ts"))
    row = df.select(compact_time_key(F.col("ts")).alias("k"), bar_key(F.col("ts")).alias("b")).first()
    assert row["k"] == 202503040905
    assert row["b"] == "2025.03.04 09:05"


def test_elapsed_minutes_ignore_daylight_saving(spark):
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2024-03-10 01:30:00' a, timestamp_ntz'2024-03-10 03:30:00' b")
        assert df.select(elapsed_minutes(F.col("a"), F.col("b"))).first()[0] == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_trading_minute_index_round_trips_and_skips_weekends(spark):
    times = [dt.datetime(2025, 3, 7, 23, 59), dt.datetime(2025, 3, 10, 0, 0), dt.datetime(2025, 3, 3, 0, 0)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp").select(
        F.col("ts").cast("timestamp_ntz").alias("ts"))
    rows = df.select("ts", trading_minutes_before(F.col("ts")).alias("i")).collect()
    idx = {r["ts"]: r["i"] for r in rows}
    assert idx[dt.datetime(2025, 3, 10, 0, 0)] - idx[dt.datetime(2025, 3, 7, 23, 59)] == 1
    assert idx[dt.datetime(2025, 3, 10, 0, 0)] - idx[dt.datetime(2025, 3, 3, 0, 0)] == 5 * 1440
    back = df.select(trading_minute_at(trading_minutes_before(F.col("ts"))).alias("t")).collect()
    assert [r["t"] for r in back] == times
