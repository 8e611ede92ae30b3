"""Research jobs on whole price histories: longer bars, clock shifts, rotation, barriers and dense training rows.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrength.operators import clocks, panel, rotation, strength, training
from fxstrength.operators import outcomes as outcome_ops
from fxstrength.operators.barriers import sweep_barriers
from fxstrength.operators.rollup import rollup_bars as roll_up
from fxstrength.plans import pipeline
from fxstrength.plans.file_jobs import all_basket_bars
from fxstrength.plans.inputs import Inputs
from fxstrength.plans.label_jobs import Labelling, handed_over_signals
from fxstrength.session import cut_lineage
from fxstrength.sources.parameters import M5, M30


def rollup_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars rolled up to bars of 5 minutes to a day."""
    return roll_up(Inputs(spark, tables_dir).clean_days)


def feed_clock_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clock shift at which each feed's prices fit the other feeds' best."""
    inp = Inputs(spark, tables_dir)
    return clocks.best_shifts(clocks.shifted_gaps(all_basket_bars(inp), inp.basket))


def strength_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings of the strongest currency against the weakest on M30 samples, with their gain."""
    inp = Inputs(spark, tables_dir)
    sampled = panel.sample_timeframe(pipeline.repaired(inp), M30.timeframe)
    return rotation.holdings(strength.cross_strengths(sampled, inp.basket, M30.period).where("NOT synthetic"))


def barrier_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What M5 signals earn on each pair with other distances of target and stop."""
    inp = Inputs(spark, tables_dir)
    inp.share_basket_bars = True
    lab = Labelling(inp, handed_over_signals(inp, M5))
    return sweep_barriers(lab.entries, lab.bars, inp.basket)


def dense_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and labels of every observed five-minute sample, as if it were the only signal."""
    inp = Inputs(spark, tables_dir)
    inp.share_basket_bars = True
    samples = cut_lineage(training.minutes_since_breach(pipeline.strength(inp, M5), M5.threshold).where("NOT synthetic"), "samples")
    entries = cut_lineage(outcome_ops.trade_entries(samples, inp.basket_bars, inp.basket), "sample-entries")
    touches = outcome_ops.first_touch(entries, inp.basket_bars)
    alone = entries.select("feed_id", "side", "ts", "pair", F.lit(True).alias("admitted"))
    matrix = training.label_matrix(outcome_ops.outcomes(entries, touches, alone), inp.basket)
    return training.training_table(samples, matrix).select(
        "feed_id", "side", "ts", *training.FEATURES, "time_day", "time_diff", *training.LABELS)
