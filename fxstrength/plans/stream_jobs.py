"""Jobs that maintain tables as bar lines arrive, in daily batches or as a stream.

Each job takes ``(spark, tables_dir)``, applies every line that it has not applied
before and returns the table.  Its state lies in a folder of its own under the
session's checkpoint directory, so the next call goes on where the last one ended
or stopped.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrength.plans.inputs import Inputs
from fxstrength.session import state_dir, tune
from fxstrength.sources import bars as bar_source
from fxstrength.sources.parameters import M5, M30, Preset
from fxstrength.sources.tables import BARS
from fxstrength.streaming import ingest
from fxstrength.streaming.arrivals import arrival_days, grouped_batches
from fxstrength.streaming.hours import HourState
from fxstrength.streaming.incremental import SignalState
from fxstrength.streaming.trades import TradeState


def state_of(spark: SparkSession, name: str, tables_dir: str, batches: dict[str, str], applied: Callable[[str], Iterable[str]]) -> str:
    """The folder of the state that was built from these batches, or from some of them.

    Lines never change after the day they arrive.  If they did, the tables are
    others than before, and they get a state of their own.
    """
    root = state_dir(spark, name, tables_dir)
    return next(f"{root}/{n}" for n in itertools.count() if set(applied(f"{root}/{n}")) <= set(batches.values()))


def upsert_clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge bar lines into the clean table, each arrival day as a batch of its own."""
    inp = Inputs(spark, tables_dir)
    batches = arrival_days(inp.raw_bars)
    table_dir = state_of(spark, "upsert_clean_bars", tables_dir, batches, lambda root: ingest.applied_batches(spark, root))
    ingest.apply_bar_batches(inp.raw_bars, table_dir, batches)
    return ingest.merged_clean_table(spark, table_dir)


def stream_clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the bar table as a stream into the clean table and quarantine."""
    Inputs(spark, tables_dir)
    run_dir = state_dir(spark, "stream_clean_bars", tables_dir)
    ingest.stream_bar_lines(spark, tables_dir, f"{BARS}.parquet", f"{run_dir}/table", f"{run_dir}/checkpoint")
    return ingest.merged_clean_table(spark, f"{run_dir}/table")


def stream_hourly_bar_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered minutes per feed, pair and hour from the bar stream, late lines apart."""
    return hour_state(spark, tables_dir, f"{BARS}.parquet", state_dir(spark, "stream_hourly_bar_counts", tables_dir)).counts().drop("closed")


def hour_state(spark: SparkSession, source_dir: str, file_glob: str, run_dir: str) -> HourState:
    """Hourly counts in ``run_dir`` with all files of the bar stream applied."""
    state = HourState(tune(spark), f"{run_dir}/hours")
    ingest.run_stream(spark, source_dir, file_glob, f"{run_dir}/checkpoint",
                      lambda lines, epoch: state.apply(bar_source.valid_lines(lines), str(epoch)))
    return state


def daily_state(spark: SparkSession, tables_dir: str, preset: Preset, kind: type[SignalState] = SignalState,
                most_days: int | None = None) -> SignalState:
    """The state of a preset with every arrival day applied, or the next ``most_days``."""
    inp = Inputs(spark, tables_dir)
    days = arrival_days(inp.raw_bars)
    open_state = lambda root: kind(spark, root, inp.basket, preset)
    state = open_state(state_of(spark, f"daily-{kind.__name__}-{preset.name}", tables_dir, days, lambda root: open_state(root).store.applied()))
    waiting = [day for day, batch in days.items() if batch not in state.store.applied()][:most_days]
    for group, lines in grouped_batches(inp.raw_bars, waiting, state.together):
        place = F.array_position(F.array(*[F.lit(day).cast("date") for day in group]), F.to_date("received_at")) - 1
        state.apply_together(bar_source.valid_lines(lines), [days[day] for day in group], place, group)
    return state


def incremental_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M30 signals kept current one arrival day at a time."""
    return daily_state(spark, tables_dir, M30).signals()


def incremental_strength_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired panel with row numbers and M30 strengths, kept current one arrival day at a time."""
    return daily_state(spark, tables_dir, M30).numbered_panel()


def signal_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival day on which each M30 signal appeared, and that on which later bars withdrew it."""
    return daily_state(spark, tables_dir, M30).change_log()


def refresh_open_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M5 trade outcomes kept current one arrival day at a time."""
    return daily_state(spark, tables_dir, M5, TradeState).outcomes()


def streamed_state(spark: SparkSession, tables_dir: str, preset: Preset, kind: type[SignalState] = SignalState) -> SignalState:
    """The state of a preset with all files of the bar stream applied, one micro-batch after the other."""
    inp = Inputs(spark, tables_dir)
    run_dir = state_dir(spark, f"stream-{kind.__name__}-{preset.name}", tables_dir)
    state = kind(spark, f"{run_dir}/state", inp.basket, preset)
    ingest.run_stream(spark, tables_dir, f"{BARS}.parquet", f"{run_dir}/checkpoint",
                      lambda lines, epoch: state.apply(bar_source.valid_lines(lines), str(epoch)))
    return state


def stream_usd_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M30 signals kept current from the bar stream, corrected as late bars arrive."""
    return streamed_state(spark, tables_dir, M30).signals()


def stream_trade_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M5 trades tracked from the bar stream: opened per signal and pair, closed by later bars."""
    return streamed_state(spark, tables_dir, M5, TradeState).outcomes()
