"""Jobs of the signal program: bars to panel, strengths and USD signals.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstrength.operators import panel as panel_ops
from fxstrength.operators import strength as strength_ops
from fxstrength.operators.panel import CLOSES, PREV_CLOSES
from fxstrength.operators.signals import SIGNAL_COLUMNS
from fxstrength.plans import pipeline
from fxstrength.plans.inputs import Inputs
from fxstrength.session import scratch_dir
from fxstrength.sources import bars as bar_source
from fxstrength.sources import files
from fxstrength.sources.parameters import M5, M30


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and deduplicate every bar line; write the clean and quarantine tables.

    The clean table is partitioned by feed and pair; both tables are
    overwritten, so a rerun on the same input leaves them unchanged.  Returns
    the clean table as written.
    """
    inp = Inputs(spark, tables_dir)
    out = scratch_dir(spark, "clean_bars")
    clean_path, quarantine_path = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    bar_source.write_bar_tables(inp.clean, bar_source.quarantine(inp.raw_bars), clean_path, quarantine_path)
    return bar_source.read_clean_table(spark, clean_path)


def bar_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line that fails validation, with the first failing reason."""
    return bar_source.quarantine(Inputs(spark, tables_dir).raw_bars)


def align_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes at which all seven basket pairs have a clean bar, per feed."""
    return pipeline.aligned(Inputs(spark, tables_dir))


def previous_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aligned minute with the previous aligned minute's time, minute and closes."""
    prev = panel_ops.previous_row(pipeline.aligned(Inputs(spark, tables_dir)))
    return prev.select("feed_id", "ts", "minute", "prev_ts", "prev_minute", *PREV_CLOSES)


def find_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned rows whose step from the previous row skips a five-minute mark."""
    prev = panel_ops.previous_row(pipeline.aligned(Inputs(spark, tables_dir)))
    return panel_ops.find_gaps(prev).select("feed_id", "ts", "prev_ts", "minute", "prev_minute")


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One midpoint row per gap, at the skipped mark of the current row's hour."""
    prev = panel_ops.previous_row(pipeline.aligned(Inputs(spark, tables_dir)))
    return panel_ops.interpolate_gaps(panel_ops.find_gaps(prev)).select(
        "feed_id", "ts", "source_ts", *CLOSES
    )


def repaired_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed aligned minutes plus midpoint fills; also written as CSV in time order."""
    inp = Inputs(spark, tables_dir)
    panel = pipeline.repaired(inp)
    files.write_repaired_panel_csv(panel, scratch_dir(spark, "repaired_panel"))
    return pipeline.panel_columns(panel)


def fill_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day: aligned minutes, midpoint fills, fills on an observed minute."""
    aligned = pipeline.aligned(Inputs(spark, tables_dir))
    fills = panel_ops.interpolate_gaps(panel_ops.find_gaps(panel_ops.previous_row(aligned)))
    observed = aligned.select("feed_id", "ts", F.lit(True).alias("_observed"))
    fill_days = (
        fills.join(observed, ["feed_id", "ts"], "left")
        .groupBy("feed_id", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("fills"),
             F.count(F.col("_observed")).alias("fills_on_observed"))
    )
    aligned_days = aligned.groupBy("feed_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("aligned")
    )
    return aligned_days.join(fill_days, ["feed_id", "day"], "left").select(
        "feed_id", "day", "aligned",
        F.coalesce("fills", F.lit(0)).cast("long").alias("fills"),
        F.coalesce("fills_on_observed", F.lit(0)).cast("long").alias("fills_on_observed"),
    )


def sample_timeframe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired panel rows sampled at every distinct preset timeframe of at least 1."""
    inp = Inputs(spark, tables_dir)
    timeframes = (inp.presets.where(F.col("timeframe") >= 1)
                  .select(F.col("timeframe").cast("int").alias("timeframe")).distinct())
    sampled = panel_ops.sample_timeframes(pipeline.repaired(inp), timeframes)
    return sampled.select("timeframe", "feed_id", "ts", "synthetic", *CLOSES)


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """33-row trailing mean of each close on the :00 and :30 samples, per feed."""
    avgs = pipeline.with_averages(Inputs(spark, tables_dir), M30.timeframe, M30.period)
    return avgs.select("feed_id", "ts", "synthetic", *strength_ops.SMAS)


def basket_strength_m30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-currency strength in pips and the USD basket, preset M30."""
    return pipeline.strength_table(Inputs(spark, tables_dir), M30)


def currency_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the M30 strengths: one row per feed, sampled time and currency."""
    inp = Inputs(spark, tables_dir)
    avgs = pipeline.with_averages(inp, M30.timeframe, M30.period)
    return strength_ops.currency_strength_long(avgs, inp.basket, M30.period)


def eight_currency_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of each of the eight currencies against the other seven, on M30 samples."""
    inp = Inputs(spark, tables_dir)
    return strength_ops.cross_strength(panel_ops.sample_timeframe(pipeline.repaired(inp), M30.timeframe), inp.basket, M30.period)


def multi_timeframe_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD basket strength for every distinct (timeframe, period) of the presets.

    The repaired panel is computed once; each (timeframe, period) combination
    gets its own sampled series and trailing window, and all are unioned into
    one plan (the combinations come from the small preset table).
    """
    from fxstrength.plans.sweep import strength_sweep

    inp = Inputs(spark, tables_dir)
    combos = (inp.presets
              .where((F.col("timeframe") >= 1) & (F.col("period") >= 1) & F.col("threshold").isNotNull()
                     & F.col("quiet_minutes").isNotNull() & F.col("preset").isNotNull())
              .select(F.col("timeframe").cast("int").alias("timeframe"),
                      F.col("period").cast("int").alias("period")).distinct())
    swept = strength_sweep(inp, combos)
    return swept.select("timeframe", "period", "feed_id", "ts", "synthetic", "basket")


def strongest_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each M30 sample, the currency USD is strongest and weakest against."""
    strength = pipeline.strength_table(Inputs(spark, tables_dir), M30)
    # Ties go to the currency first in this order.
    tie_order = ["CAD", "EUR", "GBP", "JPY", "NZD", "CHF", "AUD"]
    entries = [F.struct(F.col(c.lower()).alias("s"), F.lit(-i).alias("o"), F.lit(c).alias("ccy"))
               for i, c in enumerate(tie_order)]
    low_entries = [F.struct((-F.col(c.lower())).alias("s"), F.lit(-i).alias("o"), F.lit(c).alias("ccy"))
                   for i, c in enumerate(tie_order)]
    top = F.greatest(*entries)
    bottom = F.greatest(*low_entries)
    return strength.select(
        "feed_id", "ts", "synthetic",
        top["ccy"].alias("top_ccy"), top["s"].alias("top_strength"),
        bottom["ccy"].alias("bottom_ccy"), (-bottom["s"]).alias("bottom_strength"),
    ).withColumn("spread_pips", F.col("top_strength") - F.col("bottom_strength"))


def threshold_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M30 samples with the basket above +25 (sell) or below -25 (buy)."""
    return pipeline.breaches(Inputs(spark, tables_dir), M30).select(
        "feed_id", "side", "ts", "synthetic", "basket"
    )


def breach_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each M30 breach with the wall-clock minutes since the previous one of its side."""
    return pipeline.breach_gaps(Inputs(spark, tables_dir), M30).select(
        "feed_id", "side", "ts", "synthetic", "prev_ts", "gap_minutes"
    )


def _signal_job(spark: SparkSession, tables_dir: str, preset, name: str) -> DataFrame:
    """Compute a preset's signals, write the ten-field files, return them as read back."""
    signals = pipeline.signals(Inputs(spark, tables_dir), preset)
    path = scratch_dir(spark, name)
    files.write_signal_files(signals, path)
    return files.read_signal_files(spark, path).select(*SIGNAL_COLUMNS)


def usd_signals_m30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signal program end to end with preset M30, written as signal files."""
    return _signal_job(spark, tables_dir, M30, "usd_signals_m30")


def usd_signals_m5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signal program with preset M5, whose files the labelling program reads."""
    return _signal_job(spark, tables_dir, M5, "usd_signals_m5")


def signal_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 M30 signals of each feed and side, ranked by time."""
    signals = pipeline.signals(Inputs(spark, tables_dir), M30)
    return first_per_group(signals, ["feed_id", "side"], "ts", 20).select(
        "feed_id", "side", "rank", *[c for c in SIGNAL_COLUMNS if c not in ("feed_id", "side")]
    )


def first_per_group(df: DataFrame, keys: list[str], order: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` per group, ranked from 1.

    Two passes keep every task small however long a group's history is: the
    first n per group and month, then the first n of those per group.
    """
    month = F.trunc(F.to_date(order), "month")
    local = Window.partitionBy(*keys, month).orderBy(order)
    shortlist = df.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n).drop("_r")
    overall = Window.partitionBy(*keys).orderBy(order)
    return shortlist.withColumn("rank", F.row_number().over(overall).cast("int")).where(F.col("rank") <= n)


def pair_strength_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of each basket pair on its own :00/:30 bars, period 33, per feed."""
    inp = Inputs(spark, tables_dir)
    return strength_ops.pair_strength(inp.clean, inp.basket, M30.period, M30.timeframe)

