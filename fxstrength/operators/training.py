"""Feature and label tables for modelling, and the labelling audits.

Features of a signal are its seven strengths, the minute of the day and the
minutes since the previous breach.  Labels are the seven pairs' outcome
labels.  A signal is a training row only when all seven labels are a win or
a loss.  By default labels meet features by signal time; the positional form
pairs the i-th signal with the i-th entry of each pair's result list, which
reproduces the shifted labels of list-position matching for audit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstrength.functions.columns import elapsed_minutes, minute_of_day
from fxstrength.operators.panel import PANEL_ORDER
from fxstrength.operators.sequence import number_rows
from fxstrength.operators.signals import breach_side
from fxstrength.sources.parameters import TRAINING_CCYS, Instrument

FEATURES = [c.lower() for c in TRAINING_CCYS]
LABELS = [f"res_{c.lower()}" for c in TRAINING_CCYS]


def _label_columns(basket: dict[str, Instrument], label_col: str = "label"):
    return [
        F.max(F.when(F.col("pair") == basket[ccy].pair, F.col(label_col))).cast("int").alias(f"res_{ccy.lower()}")
        for ccy in TRAINING_CCYS
    ]


def label_matrix(outcome_rows: DataFrame, basket: dict[str, Instrument],
                 keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """One row per signal with the seven pairs' labels side by side."""
    return outcome_rows.groupBy(*keys, "side", "ts").agg(*_label_columns(basket))


def all_finished(prefix_cols: Sequence[str] = LABELS):
    cond = None
    for c in prefix_cols:
        ok = F.coalesce(F.col(c).isin(0, 1), F.lit(False))
        cond = ok if cond is None else cond & ok
    return cond


def complete_cases(matrix: DataFrame) -> DataFrame:
    """Signals whose seven labels are all 0 or 1 (any null or -1 drops the row)."""
    return matrix.where(all_finished())


def signal_features(signals: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """The nine model features of each signal."""
    return signals.select(
        *keys, "side", "ts", *FEATURES,
        minute_of_day(F.col("ts")).alias("time_day"),
        F.col("gap_minutes").alias("time_diff"),
    )


def minutes_since_breach(strength: DataFrame, threshold: float) -> DataFrame:
    """Every strength row once per side, with ``gap_minutes`` since that side's latest breach before it.

    The latest breach may lie any time back, so each day looks among its own rows
    and a small table of days carries the latest one from day to day.
    """
    own = ["feed_id", "_day"]
    before = Window.partitionBy(*own).orderBy(*PANEL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("feed_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    sides = ["buy", "sell"]
    breach = {side: F.when(breach_side(F.col("basket"), threshold) == side, F.col("ts")) for side in sides}
    rows = strength.withColumn("_day", F.to_date("ts"))
    days = rows.groupBy(*own).agg(*[F.max(breach[side]).alias(side) for side in sides]).select(
        *own, *[F.max(side).over(earlier).alias(f"_{side}_earlier") for side in sides])
    latest = rows.select("*", *[F.max(breach[side]).over(before).alias(f"_{side}") for side in sides]).join(days, own)
    return latest.select(*strength.columns, F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), elapsed_minutes(F.coalesce(f"_{side}", f"_{side}_earlier"), F.col("ts")).alias("gap_minutes"))
        for side in sides])))


def training_table(signals: DataFrame, matrix: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Features and labels of every complete signal, matched by signal time."""
    keys = list(keys)
    return signal_features(signals, keys).join(complete_cases(matrix), [*keys, "side", "ts"])


def positional_training_table(signals: DataFrame, results: DataFrame, basket: dict[str, Instrument],
                              keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Signal i of a feed and side takes position i of each pair's result list.

    Signal ordinals come from the same exact row numbering as the result
    positions, so nothing runs per whole series in one task.  Signal i is kept
    only if all seven lists have a position i and none of its labels is -1.
    """
    keys = list(keys)
    numbered = number_rows(signal_features(signals, keys), [*keys, "side"], ["ts"], F.to_date("ts"))
    numbered = numbered.withColumn("ordinal", F.col("_rn").cast("int")).drop("_rn")
    by_position = results.groupBy(*keys, "side", F.col("position").alias("ordinal")).agg(
        *_label_columns(basket))
    present = None
    for c in LABELS:
        ok = F.col(c).isNotNull() & (F.col(c) != -1)
        present = ok if present is None else present & ok
    return numbered.join(by_position, [*keys, "side", "ordinal"]).where(present).select(
        *keys, "side", "ordinal", "ts", *FEATURES, "time_day", "time_diff", *LABELS
    )
