"""Prices of other feeds for the minutes that a feed lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.functions.columns import hour_start
from fxstrength.operators.sequence import trailing_window

SERIES = ["feed_id", "pair"]
PRICES = ["high", "low", "close"]


def backfill_gaps(bars: DataFrame) -> DataFrame:
    """Each missing minute that another feed quotes, with the median of those quotes.

    A gap is the time between two neighbouring bars of a feed and pair.  Every
    feed with a bar in a gap is another one, so the medians are the same for all
    feeds that lack the minute and are computed once.  Gaps meet them by pair and
    hour; no minute is listed that nobody quotes.
    """
    neighbours = trailing_window(bars.select(*SERIES, "ts"), SERIES, ["ts"], 1, lambda w: [F.lag("ts").over(w).alias("_after")])
    hours = F.sequence(hour_start(F.col("_after")), hour_start(F.col("ts")), F.expr("INTERVAL 1 HOUR"))
    gaps = (neighbours.where(F.col("ts") > F.timestamp_add("MINUTE", F.lit(1), F.col("_after")))
            .select(*SERIES, "_after", F.col("ts").alias("_before"), F.explode(hours).alias("_hour")))
    quotes = bars.groupBy("pair", "ts").agg(*[F.median(c).alias(c) for c in PRICES], F.count(F.lit(1)).alias("sources"))
    return (gaps.join(quotes.withColumn("_hour", hour_start(F.col("ts"))), ["pair", "_hour"])
            .where("ts > _after AND ts < _before").select(*SERIES, "ts", *PRICES, "sources"))
