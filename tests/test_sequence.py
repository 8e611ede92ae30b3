"""Chunked row windows equal the plain window over each whole series."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fxstrength.operators.sequence import trailing_window


def _series(spark, seed):
    rng = random.Random(seed)
    rows = []
    for feed in (1, 2, 3):
        t = dt.datetime(2025, 1, 1)
        for _ in range(rng.randint(50, 400)):
            # Irregular gaps: minutes to days, so blocks hold very different row counts.
            t += dt.timedelta(minutes=rng.choice([1, 1, 2, 7, 60, 600, 3000]))
            rows.append((feed, t, rng.random()))
    df = spark.createDataFrame(rows, "feed long, ts timestamp, x double")
    return df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def test_trailing_average_and_lag_match_plain_window(spark):
    df = _series(spark, 7)
    period = 9

    def cols(w):
        return [F.avg("x").over(w.rowsBetween(-(period - 1), 0)).alias("avg_x"),
                F.lag("ts").over(w).alias("prev_ts"), F.count("x").over(w.rowsBetween(-(period - 1), 0)).alias("n")]

    got = trailing_window(df, ["feed"], ["ts"], period - 1, cols, chunk_rows=16)
    plain = Window.partitionBy("feed").orderBy("ts")
    want = df.select("feed", "ts", "x", *cols(plain))
    g = sorted(got.select("feed", "ts", "avg_x", "prev_ts", "n").collect())
    w = sorted(want.select("feed", "ts", "avg_x", "prev_ts", "n").collect())
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a["prev_ts"] == b["prev_ts"] and a["n"] == b["n"]
        assert abs(a["avg_x"] - b["avg_x"]) < 1e-12


def test_chunk_size_does_not_change_results(spark):
    df = _series(spark, 11)

    def cols(w):
        return [F.sum("x").over(w.rowsBetween(-3, 0)).alias("s")]

    small = sorted(trailing_window(df, ["feed"], ["ts"], 3, cols, chunk_rows=5).select("feed", "ts", "s").collect())
    large = sorted(trailing_window(df, ["feed"], ["ts"], 3, cols, chunk_rows=4096).select("feed", "ts", "s").collect())
    assert [r["ts"] for r in small] == [r["ts"] for r in large]
    assert all(abs(a["s"] - b["s"]) < 1e-12 for a, b in zip(small, large))
