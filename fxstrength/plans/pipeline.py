"""The signal program as composable stages over one job's inputs.

raw lines -> clean bars -> aligned panel -> repaired panel -> sampled rows ->
moving averages -> strengths and basket -> breaches -> breach gaps -> signals
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.operators import panel as panel_ops
from fxstrength.operators import signals as signal_ops
from fxstrength.operators import strength as strength_ops
from fxstrength.operators.panel import CLOSES
from fxstrength.plans.inputs import Inputs
from fxstrength.session import cut_lineage
from fxstrength.sources.parameters import Preset


def aligned(inp: Inputs) -> DataFrame:
    """The aligned panel, materialised once: every later stage reads it."""
    if inp.aligned_cache is None:
        bars = inp.basket_bars if inp.share_basket_bars else inp.clean
        inp.aligned_cache = cut_lineage(panel_ops.align_panel(bars, inp.basket), "aligned")
    return inp.aligned_cache


def repaired(inp: Inputs) -> DataFrame:
    """Repaired panel with internal ``source_ts`` kept for ordering."""
    return panel_ops.repaired_panel(aligned(inp))


def with_averages(inp: Inputs, timeframe: int, period: int) -> DataFrame:
    return strength_ops.moving_average(panel_ops.sample_timeframe(repaired(inp), timeframe), period)


def strength(inp: Inputs, preset: Preset) -> DataFrame:
    """Sampled rows with the seven strengths and the basket (plus ``source_ts``).

    Materialised: breaches, gaps and reports all read it.
    """
    key = (preset.timeframe, preset.period)
    if key not in inp.strength_cache:
        inp.strength_cache[key] = cut_lineage(strength_ops.strengths(
            with_averages(inp, preset.timeframe, preset.period), inp.basket, preset.period
        ), "strength")
    return inp.strength_cache[key]


def breaches(inp: Inputs, preset: Preset) -> DataFrame:
    return signal_ops.threshold_breaches(strength(inp, preset), preset.threshold)


def breach_gaps(inp: Inputs, preset: Preset) -> DataFrame:
    return signal_ops.breach_gaps(breaches(inp, preset))


def signals_with_source(inp: Inputs, preset: Preset) -> DataFrame:
    """Signals with ``synthetic`` kept (a signal may sit on a midpoint fill)."""
    return signal_ops.debounce(breach_gaps(inp, preset), preset.quiet_minutes)


def signals(inp: Inputs, preset: Preset) -> DataFrame:
    return signals_with_source(inp, preset).select(*signal_ops.SIGNAL_COLUMNS)


STRENGTH_COLUMNS = ["feed_id", "ts", "synthetic", *CLOSES, "basket"]


def strength_table(inp: Inputs, preset: Preset) -> DataFrame:
    return strength(inp, preset).select(*STRENGTH_COLUMNS)


def panel_columns(df: DataFrame) -> DataFrame:
    return df.select("feed_id", "ts", "synthetic", *CLOSES)


def minute_col() -> F.Column:
    return F.minute("ts").cast("int")
