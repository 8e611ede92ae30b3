"""Jobs of the labelling program: M5 signals traded on the seven basket pairs.

The signals are written as the ten-field signal files and read back, as the
labelling program receives them; the read-back also cuts the long signal
lineage before the trade joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrength.operators import equity as equity_ops
from fxstrength.operators import event_study
from fxstrength.operators import outcomes as outcome_ops
from fxstrength.operators import training as training_ops
from fxstrength.operators.signals import SIGNAL_COLUMNS
from fxstrength.plans import pipeline
from fxstrength.plans.inputs import Inputs
from fxstrength.session import cut_lineage, scratch_dir
from fxstrength.sources import files
from fxstrength.sources.parameters import M5, Preset

OUTCOME_OUTPUT = ["feed_id", "side", "ts", "pair", "entry", "exit_ts", "status", "label"]


def handed_over_signals(inp: Inputs, preset: Preset = M5) -> DataFrame:
    """A preset's signals written as signal files and read back."""
    path = scratch_dir(inp.spark, f"signals_{preset.name}")
    files.write_signal_files(pipeline.signals(inp, preset), path)
    return files.read_signal_files(inp.spark, path).select(*SIGNAL_COLUMNS)


class Labelling:
    """The labelling chain for one set of signals, as lazy DataFrames."""

    def __init__(self, inp: Inputs, signals: DataFrame, keys: Sequence[str] = ("feed_id",),
                 clean: DataFrame | None = None):
        self.inp = inp
        self.signals = signals
        self.keys = list(keys)
        self.clean = inp.clean if clean is None else clean

    @cached_property
    def bars(self) -> DataFrame:
        """Basket bars with the columns trading needs, materialised once.

        Entry pricing, the own-hour check, the block summaries and the exit
        search all read them; writing them once replaces re-runs of the bar
        deduplication over the raw lines.
        """
        if self.clean is self.inp.clean:
            return self.inp.basket_bars
        pairs = [i.pair for i in self.inp.basket.values()]
        return cut_lineage(
            self.clean.where(F.col("pair").isin(pairs)).select("feed_id", "pair", "ts", "high", "low", "close"),
            "basket_bars")

    @cached_property
    def entries(self) -> DataFrame:
        return cut_lineage(outcome_ops.trade_entries(self.signals, self.bars, self.inp.basket, self.keys))

    @cached_property
    def touches(self) -> DataFrame:
        return cut_lineage(outcome_ops.first_touch(self.entries, self.bars, self.keys))

    @cached_property
    def admitted(self) -> DataFrame:
        return outcome_ops.admit(self.touches, self.keys)

    @cached_property
    def outcomes(self) -> DataFrame:
        return cut_lineage(outcome_ops.outcomes(self.entries, self.touches, self.admitted, self.keys))

    @cached_property
    def results(self) -> DataFrame:
        return outcome_ops.result_log(self.outcomes, self.keys)

    @cached_property
    def matrix(self) -> DataFrame:
        return training_ops.label_matrix(self.outcomes, self.inp.basket, self.keys)


def _m5(spark: SparkSession, tables_dir: str) -> Labelling:
    inp = Inputs(spark, tables_dir)
    inp.share_basket_bars = True
    return Labelling(inp, handed_over_signals(inp, M5))


def trade_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each M5 signal on each basket pair, priced on the bar at exactly its minute."""
    lab = _m5(spark, tables_dir)
    return lab.entries.select("feed_id", *outcome_ops.ENTRY_COLUMNS)


def first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every priced entry, the first later bar crossing a barrier (no time limit)."""
    return _m5(spark, tables_dir).touches


def admit_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which priced entries are admitted under one open trade per feed, pair and side."""
    return _m5(spark, tables_dir).admitted.select("feed_id", "side", "ts", "pair", "admitted")


def signal_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and label of every M5 signal on every basket pair."""
    return _m5(spark, tables_dir).outcomes.select(*OUTCOME_OUTPUT)


def signal_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each pair moves after an M5 signal, and after any other bar."""
    lab = _m5(spark, tables_dir)
    return event_study.event_study(event_study.later_moves(lab.bars), lab.signals, lab.inp.basket)


def equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running profit in pips and drawdown of each feed's finished M5 trades."""
    lab = _m5(spark, tables_dir)
    return equity_ops.equity_curve(cut_lineage(equity_ops.trade_results(lab.outcomes, lab.inp.basket), "trade-results"))


def result_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every emitted result per feed, pair and side, in emission order."""
    return _m5(spark, tables_dir).results


def label_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven pairs' labels side by side, one row per M5 signal."""
    return _m5(spark, tables_dir).matrix


def signal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine model features of each M5 signal."""
    inp = Inputs(spark, tables_dir)
    return training_ops.signal_features(pipeline.signals(inp, M5))


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M5 signals whose seven labels are all a win or a loss."""
    return training_ops.complete_cases(_m5(spark, tables_dir).matrix)


def training_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and labels of complete M5 signals, matched by signal time.

    Also written as one CSV folder per feed and side with the training header.
    """
    lab = _m5(spark, tables_dir)
    table = training_ops.training_table(lab.signals, lab.matrix)
    files.write_training_csv(table, scratch_dir(spark, "training_tables"))
    return table.select("feed_id", "side", "ts", *training_ops.FEATURES, "time_day", "time_diff",
                        *training_ops.LABELS)


def training_tables_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows paired by list position, reproducing shifted labels for audit.

    Also written as one CSV folder per feed and side with the training header
    and no id.
    """
    lab = _m5(spark, tables_dir)
    table = training_ops.positional_training_table(lab.signals, lab.results, lab.inp.basket)
    files.write_training_csv(table, scratch_dir(spark, "training_tables_positional"))
    return table


def _counts(lab: Labelling) -> DataFrame:
    feeds = lab.inp.clean.select("feed_id").distinct()
    legs = F.array(*[F.lit(i.pair) for i in sorted(lab.inp.basket.values(), key=lambda i: i.pair)])
    grid = feeds.select("feed_id", F.explode(legs).alias("pair")).select(
        "feed_id", "pair", F.explode(F.array(F.lit("buy"), F.lit("sell"))).alias("side"))
    n_signals = lab.signals.groupBy("feed_id", "side").agg(F.count(F.lit(1)).alias("n_signals"))
    n_results = lab.results.groupBy("feed_id", "pair", "side").agg(F.count(F.lit(1)).alias("n_results"))
    return (grid.join(n_signals, ["feed_id", "side"], "left")
            .join(n_results, ["feed_id", "pair", "side"], "left")
            .select("feed_id", "pair", "side",
                    F.coalesce("n_signals", F.lit(0)).cast("long").alias("n_signals"),
                    F.coalesce("n_results", F.lit(0)).cast("long").alias("n_results"))
            .withColumn("mismatch", F.col("n_signals") != F.col("n_results")))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, pair and side: M5 signals against emitted results."""
    return _counts(_m5(spark, tables_dir))


def count_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and side: do all seven pairs emit the same number of results?"""
    counts = _counts(_m5(spark, tables_dir))
    return counts.groupBy("feed_id", "side").agg(
        F.min("n_results").alias("min_results"), F.max("n_results").alias("max_results")
    ).withColumn("consistent", F.col("min_results") == F.col("max_results"))


def win_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side and pair, a classifier of win labels from the nine features; held-out signals scored.

    Trained on the earlier 80% of each side's complete M5 signals (matched by
    signal time), scored on the latest 20%.
    """
    from fxstrength.operators.classifier import score_held_out

    lab = _m5(spark, tables_dir)
    table = cut_lineage(training_ops.training_table(lab.signals, lab.matrix), "training_rows")
    return score_held_out(table)
