"""Data-quality reports on the raw and clean bar tables.

All of them are aggregations or row-numbered windows; none looks at a whole
feed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstrength.functions.columns import interval_micros, trading_minutes_before
from fxstrength.operators.sequence import trailing_window
from fxstrength.session import bounded_broadcast

# Minutes per trading week (Monday to Friday).
WEEK_TRADING_MINUTES = 5 * 1440
# Trading-minute index 0 is Monday 1970-01-05 00:00.
TRADING_EPOCH = "1970-01-05 00:00:00"


def normalised_vendor(vendor: Column) -> Column:
    """Trimmed, inner runs of white space made one space, lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(vendor, r"^\s+|\s+$", ""), r"\s+", " "))


def trading_minute_at(index: Column) -> Column:
    """The timestamp of a trading-minute index (inverse of ``trading_minutes_before``)."""
    week = F.floor(index / F.lit(WEEK_TRADING_MINUTES))
    in_week = index - week * WEEK_TRADING_MINUTES
    day = F.floor(in_week / F.lit(1440))
    minute = in_week - day * 1440
    minutes = week * (7 * 1440) + day * 1440 + minute
    return F.timestamp_add("MINUTE", minutes, F.lit(TRADING_EPOCH).cast("timestamp_ntz"))


def version_struct() -> Column:
    return F.struct("open", "high", "low", "close", "tick_volume")


def bar_quality_daily(parsed: DataFrame) -> DataFrame:
    """Per feed, pair and day: raw lines, rejected, clean, repeated, conflicted and late lines.

    ``parsed`` is the output of ``parse_lines``.  Copies of a line share feed,
    file name and line number, so "distinct valid rows" are distinct
    (file name, line number) among valid rows.  A first aggregate per minute
    feeds a second per day.
    """
    readable = parsed.where(F.col("pair").isNotNull() & F.col("ts").isNotNull())
    valid = F.col("reason").isNull()
    late = valid & (F.col("received_at") > F.timestamp_add("MINUTE", F.lit(61), F.col("ts")))
    per_minute = readable.groupBy("feed_id", "pair", "ts").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~valid, F.lit(1))).alias("n_rejected"),
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.count_distinct(F.when(valid, F.struct("file_name", "line_no"))).alias("n_distinct"),
        F.count_distinct(F.when(valid, version_struct())).alias("n_versions"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
    )
    return per_minute.groupBy("feed_id", "pair", F.to_date("ts").alias("day")).agg(
        F.sum("n_lines").cast("long").alias("lines"),
        F.sum("n_rejected").cast("long").alias("rejected"),
        F.count(F.when(F.col("n_valid") > 0, F.lit(1))).cast("long").alias("clean"),
        F.sum(F.col("n_valid") - F.col("n_distinct")).cast("long").alias("repeated"),
        F.count(F.when(F.col("n_versions") >= 2, F.lit(1))).cast("long").alias("conflicted"),
        F.sum("n_late").cast("long").alias("late"),
    )


def duplicate_bars(valid: DataFrame) -> DataFrame:
    """Feed, pair and minute delivered more than once among valid lines."""
    kept = F.max(F.struct("received_at", "line_no", "file_name"))
    return (
        valid.groupBy("feed_id", "pair", "ts").agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version_struct()).alias("versions"),
            kept.alias("_kept"),
        )
        .where(F.col("copies") >= 2)
        .select("feed_id", "pair", "ts", "copies", F.col("versions").cast("long").alias("versions"),
                F.when(F.col("versions") == 1, F.lit("repeat")).otherwise(F.lit("conflict")).alias("kind"),
                F.col("_kept.line_no").alias("kept_line_no"))
    )


def missing_minute_runs(clean: DataFrame) -> DataFrame:
    """Runs of trading minutes with no bar of a pair between two of its bars.

    Each bar's trading-minute index is compared with the previous bar's (an
    exact lag over the row-numbered series); a difference above one is a run,
    weekends skipped.  Stretches before a pair's first or after its last bar
    touch the ends and are not runs.
    """
    indexed = clean.select("feed_id", "pair", "ts", trading_minutes_before(F.col("ts")).alias("_idx"))
    with_prev = trailing_window(indexed, ["feed_id", "pair"], ["ts"], 1,
                                lambda w: [F.lag("_idx").over(w).alias("_prev_idx")])
    runs = with_prev.where(F.col("_idx") - F.col("_prev_idx") > 1)
    return runs.select(
        "feed_id", "pair",
        trading_minute_at(F.col("_prev_idx") + 1).alias("first_missing"),
        trading_minute_at(F.col("_idx") - 1).alias("last_missing"),
        (F.col("_idx") - F.col("_prev_idx") - 1).cast("long").alias("minutes"),
    )


def frozen_price_runs(clean: DataFrame, min_bars: int = 30) -> DataFrame:
    """Stretches of at least ``min_bars`` consecutive flat bars at one price.

    A flat bar has open = high = low = close.  ``clean`` tells the ``day`` of each bar.
    Each day of a feed and pair is cut into stretches of flat bars at one price and of
    other bars.  Only those at an end of their day can go on in another day.  They are
    few, and one window per feed and pair puts them together, so a feed stuck at one
    price for weeks is still spread over tasks.
    """
    keys = ["feed_id", "pair"]
    flat = (F.col("open") == F.col("high")) & (F.col("high") == F.col("low")) & (F.col("low") == F.col("close"))
    in_day = Window.partitionBy(*keys, "day").orderBy("ts")
    bars = clean.select(*keys, "day", "ts", F.when(flat, F.col("close")).alias("price")).withColumns({
        "_new": ~F.lag("price").over(in_day).eqNullSafe(F.col("price")),
        "_first": F.lag("ts").over(in_day).isNull(), "_last": F.lead("ts").over(in_day).isNull()})
    stretches = bars.withColumn("_stretch", F.sum(F.col("_new").cast("int")).over(in_day)).groupBy(*keys, "day", "_stretch").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("bars"), F.max("price").alias("price"),
        F.max("_first").alias("_first"), F.max("_last").alias("_last"))
    # Every day leaves its first and last stretch, flat or not, so neighbours here are neighbours in time.
    kept = stretches.where(F.col("_first") | F.col("_last") | (F.col("price").isNotNull() & (F.col("bars") >= min_bars)))
    in_series = Window.partitionBy(*keys).orderBy("first_ts")
    goes_on = F.col("_first") & F.coalesce(F.lag("price").over(in_series) == F.col("price"), F.lit(False))
    runs = (kept.withColumn("_new", (~goes_on).cast("int")).withColumn("_run", F.sum("_new").over(in_series)).groupBy(*keys, "_run")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("bars").alias("bars"), F.max("price").alias("price")))
    return runs.where(F.col("price").isNotNull() & (F.col("bars") >= min_bars)).select(*keys, "first_ts", "last_ts", "bars", "price")


def late_bars(valid: DataFrame) -> DataFrame:
    """Valid lines that arrived more than an hour after their minute closed."""
    delay = interval_micros(F.col("received_at") - F.col("ts")).cast("double") / F.lit(60_000_000.0) - F.lit(1.0)
    return valid.where(F.col("received_at") > F.timestamp_add("MINUTE", F.lit(61), F.col("ts"))).select(
        "feed_id", "pair", "ts", "line_no", "received_at", delay.alias("delay_minutes"))


def feed_coverage(clean: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed and pair: span, bar count and share of trading minutes covered."""
    spans = clean.groupBy("feed_id", "pair").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("bars"))
    trading = (trading_minutes_before(F.col("last_ts")) - trading_minutes_before(F.col("first_ts")) + 1)
    return spans.join(feeds.select("feed_id", "feed_code", "vendor"), "feed_id").select(
        "feed_id", "feed_code", normalised_vendor(F.col("vendor")).alias("vendor"), "pair",
        "first_ts", "last_ts", F.col("bars").cast("long").alias("bars"),
        trading.cast("long").alias("trading_minutes"),
        (F.col("bars") / trading).alias("coverage"),
    )


def feed_divergence(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per pair and minute quoted by two or more feeds: spread of their closes in pips."""
    pips = instruments.select("pair", F.col("pip").cast("double").alias("pip"))
    per_minute = clean.groupBy("pair", "ts").agg(
        F.count(F.lit(1)).alias("feeds"), F.min("close").alias("min_close"),
        F.max("close").alias("max_close"), F.median("close").alias("median_close"))
    return (per_minute.where(F.col("feeds") >= 2)
            .join(bounded_broadcast(pips), "pair")
            .select("pair", "ts", F.col("feeds").cast("long").alias("feeds"), "min_close", "max_close",
                    ((F.col("max_close") - F.col("min_close")) / F.col("pip")).alias("range_pips"),
                    "median_close"))


