"""Report jobs: data quality, feed comparison, strength and outcome summaries.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstrength.functions.columns import minute_of_hour, whole_minutes
from fxstrength.operators import quality
from fxstrength.operators import training as training_ops
from fxstrength.operators.sequence import number_rows
from fxstrength.plans import pipeline
from fxstrength.plans.inputs import Inputs
from fxstrength.plans.label_jobs import Labelling, handed_over_signals
from fxstrength.session import bounded_broadcast
from fxstrength.sources import bars as bar_source
from fxstrength.sources.parameters import M5, M30, PANEL_CCYS, reference_checks as check_tables

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Relative rank error of approximate percentiles (1/accuracy), well inside 1%.
PERCENTILE_ACCURACY = 10_000
STATUS_COUNTS = [("wins", "win"), ("losses", "loss"), ("both_hits", "both"), ("still_open", "open"),
                 ("skipped", "skipped"), ("no_bar", "no_bar")]


def reference_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the instrument and preset tables, one row each."""
    inp = Inputs(spark, tables_dir)
    return check_tables(inp.instruments, inp.presets)


def bar_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quality report per feed and pair."""
    return quality.bar_quality_daily(bar_source.parse_lines(Inputs(spark, tables_dir).raw_bars))


def duplicate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes delivered more than once, repeats told from conflicting versions."""
    return quality.duplicate_bars(Inputs(spark, tables_dir).valid)


def missing_minute_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive missing trading minutes per feed and pair."""
    return quality.missing_minute_runs(Inputs(spark, tables_dir).clean)


def frozen_price_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stale stretches of 30 or more identical flat bars."""
    return quality.frozen_price_runs(Inputs(spark, tables_dir).clean_days)


def late_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines that arrived more than an hour after their minute closed."""
    return quality.late_bars(Inputs(spark, tables_dir).valid)


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the trading week each feed's clean data covers, per pair."""
    inp = Inputs(spark, tables_dir)
    return quality.feed_coverage(inp.clean, inp.feeds)


def feed_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of closes across feeds quoting the same pair and minute."""
    inp = Inputs(spark, tables_dir)
    return quality.feed_divergence(inp.clean, inp.instruments)


def feed_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per feed: vendor, raw lines, rejected, clean, aligned, M30 signals, late lines."""
    inp = Inputs(spark, tables_dir)
    parsed = bar_source.parse_lines(inp.raw_bars)
    lines = parsed.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("reason").isNull()
                       & (F.col("received_at") > F.timestamp_add("MINUTE", F.lit(61), F.col("ts"))),
                       F.lit(1))).alias("late"))
    clean = inp.clean.groupBy("feed_id").agg(F.count(F.lit(1)).alias("clean"))
    aligned = pipeline.aligned(inp).groupBy("feed_id").agg(F.count(F.lit(1)).alias("aligned"))
    signals = pipeline.signals(inp, M30).groupBy("feed_id").agg(F.count(F.lit(1)).alias("signals_m30"))
    out = inp.feeds.select("feed_id", "feed_code", quality.normalised_vendor(F.col("vendor")).alias("vendor"))
    for part in (lines, clean, aligned, signals):
        out = out.join(part, "feed_id", "left")
    counts = ["lines", "rejected", "clean", "aligned", "signals_m30", "late"]
    return out.select("feed_id", "feed_code", "vendor",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def read_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close series of every basket pair, named by currency, per feed."""
    inp = Inputs(spark, tables_dir)
    ccy_of = {i.pair: i.ccy for i in inp.basket.values()}
    ccy = None
    for pair, c in sorted(ccy_of.items()):
        ccy = F.when(F.col("pair") == pair, F.lit(c)) if ccy is None else ccy.when(F.col("pair") == pair, F.lit(c))
    return inp.clean.where(F.col("pair").isin(list(ccy_of))).select(
        "feed_id", ccy.alias("ccy"), "ts", minute_of_hour(F.col("ts")).alias("minute"), "close")


def read_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of all basket pairs in one scan, with each pair's instrument parameters."""
    from fxstrength.sources.parameters import basket_table

    inp = Inputs(spark, tables_dir)
    # One row per instrument: a reference table, broadcast when its size allows.
    params = bounded_broadcast(basket_table(inp.instruments))
    return inp.clean.join(params, "pair").select(
        "feed_id", "pair", "ccy", "usd_sign", "pip", "spread_pips", "target_pips", "ts", "high", "low", "close")


def compact_time_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes keyed by the numeric time key yyyyMMddHHmm."""
    from fxstrength.functions.columns import compact_time_key

    inp = Inputs(spark, tables_dir)
    return inp.clean.select("feed_id", "pair", compact_time_key(F.col("ts")).alias("time_key"), "close")


def _strength_values(inp: Inputs) -> DataFrame:
    """Long-form M30 strengths plus the basket as ccy 'BASKET', with the row order."""
    strength = pipeline.strength(inp, M30)
    parts = F.array(*[F.struct(F.lit(c).alias("ccy"), F.col(c.lower()).alias("strength")) for c in PANEL_CCYS],
                    F.struct(F.lit("BASKET").alias("ccy"), F.col("basket").alias("strength")))
    return strength.select("feed_id", "ts", "synthetic", "source_ts", F.inline(parts))


def daily_strength_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily min, max, mean and last M30 strength per feed and currency (and basket)."""
    values = _strength_values(Inputs(spark, tables_dir))
    order = F.struct("ts", "synthetic", "source_ts")
    return values.groupBy("feed_id", "ccy", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.min("strength").alias("min_strength"), F.max("strength").alias("max_strength"),
        F.avg("strength").alias("mean_strength"), F.max_by("strength", order).alias("last_strength"))


def approx_strength_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of each currency's M30 strength and of the basket, per feed."""
    values = _strength_values(Inputs(spark, tables_dir))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = values.groupBy("feed_id", "ccy").agg(
        F.percentile_approx("strength", qs, PERCENTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).cast("long").alias("n"))
    return agg.select("feed_id", "ccy", F.posexplode("_v").alias("_i", "value"), "n").select(
        "feed_id", "ccy", F.element_at(qs, F.col("_i") + 1).alias("q"), "value", "n")


def approx_distinct_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct minutes delivered per feed and pair (HyperLogLog++, 1% std. error)."""
    valid = Inputs(spark, tables_dir).valid
    return valid.groupBy("feed_id", "pair").agg(
        F.approx_count_distinct("ts", 0.01).cast("long").alias("approx_minutes"))


def breach_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of consecutive M30 samples beyond the threshold on one side."""
    inp = Inputs(spark, tables_dir)
    strength = pipeline.strength(inp, M30)
    numbered = number_rows(strength.select("feed_id", "ts", "synthetic", "source_ts", "basket"),
                           ["feed_id"], ["ts", "synthetic", "source_ts"], F.to_date("ts"))
    side = F.when(F.col("basket") > M30.threshold, "sell").when(F.col("basket") < -M30.threshold, "buy")
    breaches = numbered.withColumn("side", side).where(F.col("side").isNotNull())
    by_side = Window.partitionBy("feed_id", "side").orderBy("_rn")
    islands = breaches.withColumn("_island", F.col("_rn") - F.row_number().over(by_side))
    signals = pipeline.signals(inp, M30).select("feed_id", "side", "ts", F.lit(True).alias("_signal"))
    stretches = islands.join(signals, ["feed_id", "side", "ts"], "left").groupBy("feed_id", "side", "_island").agg(
        F.min_by("ts", "_rn").alias("first_ts"), F.max_by("ts", "_rn").alias("last_ts"),
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.max("basket").alias("_max"), F.min("basket").alias("_min"),
        F.max(F.coalesce("_signal", F.lit(False))).alias("signal"))
    return stretches.select(
        "feed_id", "side", "first_ts", "last_ts", "samples",
        F.when(F.col("side") == "sell", F.col("_max")).otherwise(F.col("_min")).alias("peak_basket"), "signal")


def consensus_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M30 signal minutes and how many independent feeds agree on them."""
    inp = Inputs(spark, tables_dir)
    signals = pipeline.signals(inp, M30)
    panel_feeds = pipeline.strength(inp, M30).groupBy("ts").agg(
        F.count_distinct("feed_id").alias("feeds_with_panel"))
    per_minute = signals.groupBy("side", "ts").agg(
        F.count_distinct("feed_id").alias("feeds"),
        F.array_sort(F.collect_set("feed_id")).alias("feed_ids"),
        F.avg("basket").alias("mean_basket"))
    return per_minute.join(panel_feeds, "ts", "left").select(
        "side", "ts", F.col("feeds").cast("long").alias("feeds"), "feed_ids", "mean_basket",
        F.coalesce("feeds_with_panel", F.lit(0)).cast("long").alias("feeds_with_panel"))


def signal_to_bar_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each M30 signal and basket pair, the raw line the clean table kept for that minute."""
    from fxstrength.operators.outcomes import basket_legs

    inp = Inputs(spark, tables_dir)
    signals = pipeline.signals_with_source(inp, M30)
    legs = signals.select("feed_id", "side", "ts", "synthetic", F.inline(basket_legs(inp.basket))).select(
        "feed_id", "side", "ts", "synthetic", "pair")
    kept = bar_source.clean_with_source(inp.valid).select("feed_id", "pair", "ts", "file_name", "line_no",
                                                          "received_at")
    return legs.join(kept, ["feed_id", "pair", "ts"], "left").select(
        "feed_id", "side", "ts", "pair", "synthetic", "file_name", "line_no", "received_at")


def _m5_labelling(inp: Inputs) -> Labelling:
    inp.share_basket_bars = True
    return Labelling(inp, handed_over_signals(inp, M5))


def _status_counts(outcomes: DataFrame, keys: list[str]) -> DataFrame:
    return outcomes.groupBy(*keys).agg(
        *[F.count(F.when(F.col("status") == s, F.lit(1))).cast("long").alias(name) for name, s in STATUS_COUNTS])


def _win_rate() -> F.Column:
    decided = F.col("wins") + F.col("losses")
    return F.when(decided > 0, F.col("wins") / decided)


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M5 outcomes per feed, pair and side: counts by status and win rate."""
    inp = Inputs(spark, tables_dir)
    lab = _m5_labelling(inp)
    from fxstrength.operators.outcomes import basket_legs

    feeds = lab.signals.select("feed_id").distinct()
    grid = feeds.select("feed_id", F.inline(basket_legs(inp.basket))).select(
        "feed_id", "pair", F.explode(F.array(F.lit("buy"), F.lit("sell"))).alias("side"))
    counts = _status_counts(lab.outcomes, ["feed_id", "pair", "side"])
    out = grid.join(counts, ["feed_id", "pair", "side"], "left").select(
        "feed_id", "pair", "side", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n, _ in STATUS_COUNTS])
    return out.withColumn("win_rate", _win_rate())


def _durations(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("status").isin("win", "loss", "both")).withColumn(
        "minutes", whole_minutes(F.col("ts"), F.col("exit_ts")))


def trade_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long admitted M5 trades stay open, per pair and side over all feeds."""
    lab = _m5_labelling(Inputs(spark, tables_dir))
    return _durations(lab.outcomes).groupBy("pair", "side").agg(
        F.count(F.lit(1)).cast("long").alias("trades"),
        F.min("minutes").alias("min_minutes"), F.max("minutes").alias("max_minutes"),
        F.avg("minutes").alias("mean_minutes"), F.median("minutes").cast("double").alias("median_minutes"))


def signal_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When in the day M5 signals fire and how well they do, per side and hour."""
    lab = _m5_labelling(Inputs(spark, tables_dir))
    complete = training_ops.complete_cases(lab.matrix)
    label_sum = sum((F.col(c) for c in training_ops.LABELS[1:]), F.col(training_ops.LABELS[0]))
    scored = complete.select("feed_id", "side", "ts", label_sum.alias("_wins"), F.lit(True).alias("_complete"))
    joined = lab.signals.join(scored, ["feed_id", "side", "ts"], "left")
    return joined.groupBy("side", F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("signals"),
        F.count("_complete").cast("long").alias("complete"),
        F.avg(F.abs("basket")).alias("mean_abs_basket"),
        (F.sum("_wins") / (F.count("_complete") * F.lit(len(training_ops.LABELS)))).alias("win_share"))

