"""Bars of longer periods from one-minute bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (5, 15, 30, 60, 240, 1440)


def _start(ts: str, size: Column) -> Column:
    """Start of the period of ``size`` minutes, counted from midnight, that holds a time."""
    return F.timestamp_add("MINUTE", -((F.hour(ts) * 60 + F.minute(ts)) % size), F.col(ts))


def rollup_bars(bars: DataFrame, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """One bar per feed, pair, size and period that has any.

    ``sizes`` are minutes that divide a day, each a multiple of the first.  Bars of
    the first size are made from the minutes and all longer ones from those, so that
    only few rows are expanded.  No period reaches beyond its ``day``: bars that lie
    together by feed, pair and day are rolled up where they are.
    """
    first, *longer = sizes
    if 1440 % first or any(1440 % size or size % first for size in longer):
        raise ValueError("sizes must divide a day and be multiples of the first")

    def merged(parts: DataFrame) -> DataFrame:
        return parts.groupBy("feed_id", "pair", "day", "size", _start("ts", F.col("size")).alias("period_start")).agg(
            F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"), F.sum("tick_volume").alias("tick_volume"), F.sum("bars").alias("bars"))

    columns = ["feed_id", "pair", "size", "period_start", "open", "high", "low", "close", "tick_volume", "bars"]
    short = merged(bars.withColumn("size", F.lit(first)).withColumn("bars", F.lit(1)))
    if not longer:
        return short.select(*columns)
    # The first size takes part in the second step too, where it stays as it is.
    return merged(short.withColumnRenamed("period_start", "ts").withColumn("size", F.explode(F.array(*map(F.lit, sizes))))).select(*columns)
