"""Aligning the USD basket minute by minute and repairing skipped marks.

The aligned panel has one row per feed and minute at which all seven basket
pairs have a clean bar, with each pair's close under its currency.  A minute
missing from one pair is dropped for all, as an inner join on time would.

Gap repair compares each aligned row with the previous one by minute of the
hour only.  When the step skips a five-minute mark, by the test

    m - p > 1 and ((m % 10 > 5 and p % 10 < 5) or (0 < m % 10 < 5 and p % 10 > 5))

one synthetic row is added at minute ``5 * ceil(p / 5)`` of the current row's
hour, every close the plain midpoint of the two rows.  The test ignores the
hour, so :58 to :02 and :03 to :12 add nothing, :03 to :17 adds one row, and a
fill can land on an observed minute (:30 to :37 adds a second :30 row).  These
quirks are kept because the signals are defined on this panel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrength.functions.columns import grid_minute, minute_of_hour, set_minute
from fxstrength.operators.sequence import trailing_window
from fxstrength.session import bounded_broadcast
from fxstrength.sources.parameters import PANEL_CCYS, Instrument

CLOSES = [c.lower() for c in PANEL_CCYS]
PREV_CLOSES = [f"prev_{c}" for c in CLOSES]
# Order of repaired panel rows within a feed: time, observed before synthetic,
# then the source row of a fill (which makes the order total).
PANEL_ORDER = ["ts", "synthetic", "source_ts"]


def basket_closes(clean: DataFrame, basket: dict[str, Instrument], keys: Sequence[str]) -> DataFrame:
    """The closes of each minute under their currencies, null where a pair has no bar.

    A single hash aggregate pivots them into columns; the pair filter is pushed to the scan.
    """
    by_pair = {inst.pair: inst.ccy.lower() for inst in basket.values()}
    closes = [
        F.max(F.when(F.col("pair") == pair, F.col("close"))).alias(col)
        for pair, col in sorted(by_pair.items(), key=lambda kv: CLOSES.index(kv[1]))
    ]
    return clean.where(F.col("pair").isin(list(by_pair))).groupBy(*keys, "ts").agg(*closes)


def complete_minutes(closes: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """The rows of ``basket_closes`` at which all seven pairs have a bar."""
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in CLOSES])
    return closes.where(complete).select(*keys, "ts", minute_of_hour(F.col("ts")).alias("minute"), *CLOSES)


def align_panel(clean: DataFrame, basket: dict[str, Instrument], keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """One row per feed and minute at which all seven basket pairs have a bar."""
    return complete_minutes(basket_closes(clean, basket, keys), keys)


def previous_row(aligned: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Each aligned row with the previous aligned row of its feed (any distance back)."""
    carried = ["ts", "minute", *CLOSES]
    return trailing_window(
        aligned, keys, ["ts"], 1,
        lambda w: [F.lag(c).over(w).alias(f"prev_{c}") for c in carried],
    )


def gap_condition(m: Column, p: Column) -> Column:
    """The minute-of-hour test for a step that skips a five-minute mark."""
    return (
        p.isNotNull()
        & (m - p > 1)
        & (((m % 10 > 5) & (p % 10 < 5)) | ((m % 10 > 0) & (m % 10 < 5) & (p % 10 > 5)))
    )


def find_gaps(previous: DataFrame) -> DataFrame:
    """Rows of ``previous_row`` whose step from the previous row skips a mark."""
    return previous.where(gap_condition(F.col("minute"), F.col("prev_minute")))


def interpolate_gaps(gaps: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """One midpoint row per gap at the skipped mark of the current row's hour."""
    fill_ts = set_minute(F.col("ts"), grid_minute(F.col("prev_minute")))
    return gaps.select(
        *keys,
        fill_ts.alias("ts"),
        F.col("ts").alias("source_ts"),
        *[((F.col(c) + F.col(f"prev_{c}")) / 2).alias(c) for c in CLOSES],
    )


def repaired_panel(aligned: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Observed rows plus midpoint fills, with ``synthetic`` and ``source_ts``.

    ``source_ts`` is the row's own time for observed rows and the current
    row's time for fills; it only breaks ties in the row order.
    """
    fills = interpolate_gaps(find_gaps(previous_row(aligned, keys)), keys)
    observed = aligned.select(*keys, "ts", F.col("ts").alias("source_ts"), *CLOSES)
    return (
        observed.withColumn("synthetic", F.lit(False))
        .unionByName(fills.withColumn("synthetic", F.lit(True)))
        .select(*keys, "ts", "synthetic", "source_ts", *CLOSES)
    )


def sample_timeframe(panel: DataFrame, timeframe: int) -> DataFrame:
    """Panel rows whose minute of the hour is a multiple of ``timeframe``.

    Point sampling that restarts each hour: 45 keeps :00 and :45, and any
    timeframe from 60 up keeps only :00.  Nothing is aggregated.
    """
    return panel.where(F.minute("ts") % F.lit(timeframe) == 0)


def sample_timeframes(panel: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Panel rows for every timeframe in a one-column table of timeframes.

    The timeframes become a small (timeframe, minute) table of the minutes each
    one keeps, joined to the panel on the minute: an equi-join with a table of
    at most 60 rows per timeframe, broadcast.
    """
    minutes = timeframes.select(
        "timeframe", F.explode(F.sequence(F.lit(0), F.lit(59), F.col("timeframe"))).alias("_minute")
    )
    return panel.join(bounded_broadcast(minutes), F.minute("ts") == F.col("_minute")).drop("_minute")
