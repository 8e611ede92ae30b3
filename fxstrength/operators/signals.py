"""Buy and sell USD signals from the basket strength.

A sampled row whose basket exceeds ``threshold`` is a sell-USD breach, one
below ``-threshold`` a buy-USD breach (equality is neither).  A breach is a
signal when strictly more than ``quiet_minutes`` wall-clock minutes passed
since the previous *breach* of the same feed and side, so each side's first
breach is never a signal and gaps run from breach to breach, not from the
last signal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrength.functions.columns import elapsed_minutes
from fxstrength.operators.panel import CLOSES, PANEL_ORDER
from fxstrength.operators.sequence import trailing_window

SIGNAL_COLUMNS = ["feed_id", "side", "ts", *CLOSES, "basket", "gap_minutes"]


def _as_col(value: float | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def breach_side(basket: Column, threshold: float | Column) -> Column:
    t = _as_col(threshold)
    return F.when(basket > t, F.lit("sell")).when(basket < -t, F.lit("buy"))


def threshold_breaches(strength: DataFrame, threshold: float | Column) -> DataFrame:
    """Strength rows beyond the threshold, with ``side``."""
    return (strength.withColumn("side", breach_side(F.col("basket"), threshold))
            .where(F.col("side").isNotNull()))


def breach_gaps(breaches: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Add ``prev_ts`` (previous breach of the same series and side) and ``gap_minutes``."""
    with_prev = trailing_window(
        breaches, [*keys, "side"], PANEL_ORDER, 1,
        lambda w: [F.lag("ts").over(w).alias("prev_ts")],
    )
    return with_prev.withColumn("gap_minutes", elapsed_minutes(F.col("prev_ts"), F.col("ts")))


def debounce(gaps: DataFrame, quiet_minutes: float | Column) -> DataFrame:
    """Breaches more than ``quiet_minutes`` after the previous breach."""
    return gaps.where(F.col("gap_minutes") > _as_col(quiet_minutes))


def usd_signals(strength: DataFrame, threshold: float | Column, quiet_minutes: float | Column,
                keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Debounced signals with the signal columns (plus ``synthetic`` and ``source_ts``)."""
    return debounce(breach_gaps(threshold_breaches(strength, threshold), keys), quiet_minutes)
