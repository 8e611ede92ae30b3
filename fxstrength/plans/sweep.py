"""Running the signal program for many strategy presets in one plan.

The repaired panel is built once.  Each panel row is joined to the
timeframes that keep its minute (a small table of at most 60 minutes per
timeframe), so one sampled table carries every timeframe as a column.  Moving
averages need a literal frame length, so there is one trailing window per
distinct period, each over the timeframes that use it; the few distinct
periods come from the preset table.  Breaches, gaps and the quiet-period test
then run once for all presets, with the preset's threshold and quiet period as
columns and the preset name in the series key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.operators import panel as panel_ops
from fxstrength.operators import signals as signal_ops
from fxstrength.operators import strength as strength_ops
from fxstrength.plans import pipeline
from fxstrength.plans.inputs import Inputs
from fxstrength.session import bounded_broadcast
from fxstrength.sources.parameters import MAX_REFERENCE_ROWS, usable_presets_table


def _periods(combos: DataFrame) -> list[int]:
    rows = combos.select("period").distinct().limit(MAX_REFERENCE_ROWS + 1).collect()
    if len(rows) > MAX_REFERENCE_ROWS:
        raise ValueError("too many distinct periods for a preset sweep")
    return sorted(int(r["period"]) for r in rows)


def strength_sweep(inp: Inputs, combos: DataFrame) -> DataFrame:
    """Strengths for every (timeframe, period) row of ``combos``.

    Output: timeframe, period, feed_id, ts, synthetic, source_ts, the seven
    strengths and basket.
    """
    panel = pipeline.repaired(inp)
    parts = []
    for period in _periods(combos):
        timeframes = combos.where(F.col("period") == period).select("timeframe").distinct()
        sampled = panel_ops.sample_timeframes(panel, timeframes)
        with_sma = strength_ops.moving_average(sampled, period, keys=("timeframe", "feed_id"))
        parts.append(strength_ops.strengths(with_sma, inp.basket, period).withColumn("period", F.lit(period)))
    return reduce(DataFrame.unionByName, parts)


def preset_signals(inp: Inputs) -> DataFrame:
    """Signals of every usable preset, with ``preset``, ``synthetic`` and ``source_ts``."""
    presets = usable_presets_table(inp.presets).select(
        "preset", F.col("timeframe").cast("int").alias("timeframe"),
        F.col("period").cast("int").alias("period"),
        F.col("threshold").cast("double").alias("threshold"),
        F.col("quiet_minutes").cast("double").alias("quiet_minutes"),
    )
    combos = presets.select("timeframe", "period").distinct()
    swept = strength_sweep(inp, combos)
    # One row per preset: a reference table, broadcast when its size allows.
    per_preset = swept.join(bounded_broadcast(presets), ["timeframe", "period"])
    breaches = signal_ops.threshold_breaches(per_preset, F.col("threshold"))
    with_gaps = signal_ops.breach_gaps(breaches, keys=("preset", "feed_id"))
    return signal_ops.debounce(with_gaps, F.col("quiet_minutes"))

