"""Small builders for hand-made test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxstrength.sources.parameters import Instrument

BASE = dt.datetime(2025, 3, 3, 0, 0)

# A made-up basket with the real pairs' signs and pip sizes.
BASKET = {
    "EUR": Instrument("EURUSD", "EUR", -1, 0.0001, 0.7, 10.0),
    "CAD": Instrument("USDCAD", "CAD", 1, 0.0001, 1.0, 10.0),
    "GBP": Instrument("GBPUSD", "GBP", -1, 0.0001, 0.7, 10.0),
    "JPY": Instrument("USDJPY", "JPY", 1, 0.01, 1.0, 10.0),
    "NZD": Instrument("NZDUSD", "NZD", -1, 0.0001, 1.0, 10.0),
    "CHF": Instrument("USDCHF", "CHF", 1, 0.0001, 1.0, 10.0),
    "AUD": Instrument("AUDUSD", "AUD", -1, 0.0001, 1.0, 10.0),
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def bars_df(spark, rows):
    """rows: (feed_id, pair, ts, high, low, close)."""
    df = spark.createDataFrame(rows, "feed_id long, pair string, ts timestamp, high double, low double, close double")
    return df.withColumn("ts", F.col("ts").cast("timestamp_ntz")).withColumn("open", F.col("close"))


def aligned_df(spark, rows):
    """rows: (feed_id, ts, close for every basket currency)."""
    closes = ", ".join(f"{c} double" for c in ["eur", "cad", "gbp", "jpy", "nzd", "chf", "aud"])
    df = spark.createDataFrame(rows, f"feed_id long, ts timestamp, {closes}")
    df = df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    return df.withColumn("minute", F.minute("ts").cast("int"))
