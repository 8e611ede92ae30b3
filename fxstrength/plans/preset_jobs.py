"""Parameter sweep jobs: every usable strategy preset in one plan.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstrength.functions.columns import weekday_index, whole_minutes
from fxstrength.operators.signals import SIGNAL_COLUMNS
from fxstrength.plans.inputs import Inputs
from fxstrength.plans.label_jobs import OUTCOME_OUTPUT, Labelling
from fxstrength.plans.report_jobs import STATUS_COUNTS
from fxstrength.plans.sweep import preset_signals
from fxstrength.session import cut_lineage, scratch_dir
from fxstrength.sources.parameters import usable_presets_table

# Presets compete for best_preset_per_feed only with this many finished trades.
MIN_DECIDED_TRADES = 10
DURATION_QUANTILES = [0.5, 0.9, 0.99]
PERCENTILE_ACCURACY = 10_000


def _sweep_signals(inp: Inputs) -> DataFrame:
    return cut_lineage(preset_signals(inp).select("preset", *SIGNAL_COLUMNS), "preset_signals")


def preset_sweep_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals of every usable preset on every feed, written partitioned by preset, feed and side."""
    inp = Inputs(spark, tables_dir)
    signals = _sweep_signals(inp)
    path = scratch_dir(spark, "preset_sweep_signals")
    signals.write.mode("overwrite").partitionBy("preset", "feed_id", "side").parquet(path)
    return signals


def _preset_labelling(inp: Inputs) -> Labelling:
    inp.share_basket_bars = True
    return Labelling(inp, _sweep_signals(inp), keys=("preset", "feed_id"))


def preset_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of every usable preset's signals on the seven basket pairs."""
    lab = _preset_labelling(Inputs(spark, tables_dir))
    return lab.outcomes.select("preset", *OUTCOME_OUTPUT)


def preset_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable preset and side: signals, trades by status and win rate."""
    inp = Inputs(spark, tables_dir)
    lab = _preset_labelling(inp)
    grid = usable_presets_table(inp.presets).select(
        "preset", F.explode(F.array(F.lit("buy"), F.lit("sell"))).alias("side"))
    counts = lab.outcomes.groupBy("preset", "side").agg(
        F.count_distinct("feed_id", "ts").alias("signals"),
        F.count(F.when(F.col("status").isin("win", "loss", "both"), F.lit(1))).alias("trades"),
        *[F.count(F.when(F.col("status") == s, F.lit(1))).alias(n) for n, s in STATUS_COUNTS])
    names = ["signals", "trades", *[n for n, _ in STATUS_COUNTS]]
    out = grid.join(counts, ["preset", "side"], "left").select(
        "preset", "side", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
    decided = F.col("wins") + F.col("losses")
    return out.withColumn("win_rate", F.when(decided > 0, F.col("wins") / decided))


def _wins_and_losses(outcomes: DataFrame, *keys: Column | str) -> DataFrame:
    return outcomes.groupBy(*keys).agg(*[
        F.count(F.when(F.col("status") == status, F.lit(1))).cast("long").alias(name) for name, status in (("wins", "win"), ("losses", "loss"))])


def _best_preset(scores: DataFrame, *keys: str) -> DataFrame:
    """The preset with the best win rate of each group: more trades, then the smaller name, among equal ones."""
    decided = F.col("wins") + F.col("losses")
    eligible = scores.where(decided >= MIN_DECIDED_TRADES).withColumn("win_rate", F.col("wins") / decided)
    # One row per preset in a group: small by construction.
    w = Window.partitionBy(*keys).orderBy(F.desc("win_rate"), F.desc(decided), F.asc("preset"))
    return eligible.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(*keys, "preset", "wins", "losses", "win_rate")


def best_preset_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and side, the usable preset with the best win rate over 10+ finished trades."""
    lab = _preset_labelling(Inputs(spark, tables_dir))
    return _best_preset(_wins_and_losses(lab.outcomes, "feed_id", "side", "preset"), "feed_id", "side")


def walk_forward(outcomes: DataFrame) -> DataFrame:
    """Each week's best preset by the trades that had ended before, and how it did in that week.

    Scores are summed per week first.  The weeks to judge join them as rows without
    trades, so one running sum over the weeks gives each its past.
    """
    side = ["feed_id", "side"]
    week = lambda ts: F.date_sub(F.to_date(ts), weekday_index(F.col(ts)))
    decided = outcomes.where(F.col("status").isin("win", "loss"))
    ended = _wins_and_losses(decided, *side, "preset", week("exit_ts").alias("week_start"))
    weeks = outcomes.select(*side, week("ts").alias("week_start")).distinct()
    judged = ended.select(*side, "preset").distinct().join(weeks, side).withColumns({"wins": F.lit(0), "losses": F.lit(0), "_judged": F.lit(True)})
    by_week = ended.withColumn("_judged", F.lit(False)).unionByName(judged).groupBy(*side, "preset", "week_start").agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses"), F.max("_judged").alias("_judged"))
    before = Window.partitionBy(*side, "preset").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    past = by_week.withColumns({c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("wins", "losses")}).where("_judged")
    chosen = _best_preset(past, *side, "week_start").select(
        *side, "week_start", "preset", (F.col("wins") + F.col("losses")).alias("past_trades"), F.col("win_rate").alias("past_win_rate"))
    tested = _wins_and_losses(decided, *side, "preset", week("ts").alias("week_start"))
    return chosen.join(tested, [*side, "week_start", "preset"], "left").fillna(0, ["wins", "losses"]).select(
        *side, "week_start", "preset", "past_trades", "past_win_rate", "wins", "losses",
        F.try_divide("wins", F.col("wins") + F.col("losses")).alias("win_rate"))


def walk_forward_presets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, side and week, the preset that past weeks would have chosen and its trades in the week."""
    return walk_forward(_preset_labelling(Inputs(spark, tables_dir)).outcomes)


def approx_trade_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail holding times of admitted trades per usable preset and side."""
    lab = _preset_labelling(Inputs(spark, tables_dir))
    done = lab.outcomes.where(F.col("status").isin("win", "loss", "both")).withColumn(
        "minutes", whole_minutes(F.col("ts"), F.col("exit_ts")))
    qs = F.array(*[F.lit(q) for q in DURATION_QUANTILES])
    agg = done.groupBy("preset", "side").agg(
        F.percentile_approx("minutes", qs, PERCENTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).cast("long").alias("n"))
    return agg.select("preset", "side", F.posexplode("_v").alias("_i", "minutes"), "n").select(
        "preset", "side", F.element_at(qs, F.col("_i") + 1).alias("q"),
        F.col("minutes").cast("long").alias("minutes"), "n")
