"""Batch, streaming and incremental maintenance agree with the one-shot jobs."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from fxstrength.operators.panel import PANEL_ORDER
from fxstrength.operators.signals import SIGNAL_COLUMNS
from fxstrength.plans import label_jobs, pipeline, signal_jobs, stream_jobs
from fxstrength.plans.inputs import Inputs
from fxstrength.session import SharedFiles, scratch_dir
from fxstrength.sources import bars as bar_source
from fxstrength.sources.parameters import M5, M30
from fxstrength.streaming import ingest
from fxstrength.streaming.arrivals import arrival_days
from fxstrength.streaming.hours import HourState
from fxstrength.streaming.incremental import SignalState
from fxstrength.streaming.trades import OUTCOME, TradeState
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.made_feeds import bar_lines, write_tables


def test_daily_upserts_equal_one_load_and_replay_changes_nothing(spark):
    inp = Inputs(spark, data_dir("odd"))
    table_dir = scratch_dir(spark, "upsert_test")
    batches = arrival_days(inp.raw_bars)
    days = list(batches)
    # Apply the later half first, then everything: order and replays do not matter.
    ingest.apply_bar_batches(inp.raw_bars, table_dir, {day: batches[day] for day in days[len(days) // 2:]})
    ingest.apply_bar_batches(inp.raw_bars, table_dir, batches)
    expected = bar_source.clean_bars(inp.raw_bars).toPandas()
    assert_same_rows(ingest.merged_clean_table(spark, table_dir), expected)
    replay = days[0]
    batch = inp.raw_bars.where(F.to_date("received_at") == F.lit(replay).cast("date"))
    ingest._write_segment(batch, table_dir, f"day={replay}")
    assert_same_rows(ingest.merged_clean_table(spark, table_dir), expected)
    rejected = ingest.quarantine_table(spark, table_dir)
    assert_same_rows(rejected, bar_source.quarantine(inp.raw_bars).toPandas())


def test_waiting_days_are_merged_in_one_pass(spark, received):
    *_, tables = received.values()
    raw = Inputs(spark, tables).raw_bars
    table_dir = scratch_dir(spark, "one-pass")
    ingest.apply_bar_batches(raw, table_dir, arrival_days(raw))
    assert len(SharedFiles(spark).parts(f"{table_dir}/segments/segment=*")) == len(received)
    assert len(SharedFiles(spark).parts(f"{table_dir}/_applied/part-*")) == 1
    assert_same_rows(ingest.merged_clean_table(spark, table_dir), bar_source.clean_bars(raw).toPandas())


def test_stream_ingest_equals_clean_bars(spark):
    tables = data_dir("odd")
    got = stream_jobs.stream_clean_bars(spark, tables)
    expected = bar_source.clean_bars(Inputs(spark, tables).raw_bars).toPandas()
    assert_same_rows(got, expected)
    for _ in range(2):
        assert_same_rows(stream_jobs.upsert_clean_bars(spark, tables), expected)


def test_a_table_of_one_segment_is_read_without_a_shuffle(spark):
    raw = Inputs(spark, data_dir("sf0.001")).raw_bars
    table_dir = scratch_dir(spark, "one-segment")
    ingest._write_segment(raw, table_dir, "batch=0")
    table = ingest.merged_clean_table(spark, table_dir)
    assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(table, bar_source.clean_bars(raw).toPandas())


def test_stream_resumes_after_restart_without_double_counts(spark, tmp_path):
    # Two source files read one per micro-batch; the second run resumes from the checkpoint.
    inp = Inputs(spark, data_dir("sf0.001"))
    src = str(tmp_path / "src")
    first, second = inp.raw_bars.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(os.path.join(src, "part_a"))
    run_dir = str(tmp_path / "run")
    stream_jobs.hour_state(spark, os.path.join(src, "*"), "*.parquet", run_dir)
    second.write.parquet(os.path.join(src, "part_b"))
    got = stream_jobs.hour_state(spark, os.path.join(src, "*"), "*.parquet", run_dir).counts()
    want = ingest.hourly_bar_counts(bar_source.valid_lines(inp.raw_bars))
    assert_same_rows(got.drop("closed"), want.toPandas())


def test_hours_close_once_the_allowance_has_passed(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2025-03-03 {text}")
    line = lambda ts, received: (1, "EURUSD", at(ts), at(received))
    valid = lambda *lines: spark.createDataFrame(lines, "feed_id long, pair string, ts timestamp_ntz, received_at timestamp_ntz")
    state = HourState(spark, scratch_dir(spark, "hours"))
    hours = lambda: {r.window_start.hour: (r.bars, r.too_late, r.closed) for r in state.counts().collect()}
    state.apply(valid(line("10:01", "10:02"), line("10:01", "10:03"), line("12:59", "13:00")), "a")
    assert hours() == {10: (1, 0, False), 12: (1, 0, False)}
    state.apply(valid(line("10:59", "13:00"), line("13:00", "13:01"), line("10:02", "13:01")), "b")
    assert hours() == {10: (2, 1, True), 12: (1, 0, False), 13: (1, 0, False)}
    # Read late but received on time; then a batch that comes again.
    state.apply(valid(line("10:30", "10:31")), "c")
    state.apply(valid(line("10:31", "10:31")), "c")
    assert hours()[10] == (3, 1, True)


@pytest.fixture(scope="module")
def received(tmp_path_factory):
    """Tables as they stand after each arrival day, the last one complete."""
    lines = bar_lines()
    root = str(tmp_path_factory.mktemp("feeds"))
    arrived = pc.cast(lines["received_at"], pa.date32())
    days = sorted(set(arrived.to_pylist()))
    return {day: write_tables(os.path.join(root, str(day)), lines.filter(pc.less_equal(arrived, pa.scalar(day)))) for day in days}


def test_state_equals_one_shot_jobs_after_every_arrival_day(spark, received):
    *_, tables = received.values()
    signals = {}
    for day, so_far in received.items():
        # Each call starts from the stored state alone, as after a stop.
        state = stream_jobs.daily_state(spark, tables, M30, most_days=1)
        inp = Inputs(spark, so_far)
        expected = pipeline.signals(inp, M30).toPandas()
        signals[day] = {(r.feed_id, r.side, r.ts): r.basket for r in expected.itertuples()}
        assert_same_rows(state.signals(), expected)
        panel = pipeline.repaired(inp).toPandas().sort_values(["feed_id", *PANEL_ORDER])
        panel["panel_no"] = panel.groupby("feed_id").cumcount()
        panel["sample_no"] = panel[panel.ts.dt.minute % 30 == 0].groupby("feed_id").cumcount()
        strength = pipeline.strength_table(inp, M30).toPandas()
        panel = panel.drop(columns="source_ts").merge(strength, "left", ["feed_id", "ts", "synthetic"], suffixes=["", "_strength"])
        assert_same_rows(state.numbered_panel(), panel)

    want, before = [], {}
    for day, after in signals.items():
        want += [(day, *s, "added", after[s]) for s in after.keys() - before.keys()]
        want += [(day, *s, "removed", before[s]) for s in before.keys() - after.keys()]
        before = after
    log = stream_jobs.signal_change_log(spark, tables)
    assert {r[4] for r in want} == {"added", "removed"}
    assert_same_rows(log, pd.DataFrame(want, columns=log.columns))


@pytest.fixture(scope="module")
def caught_up(spark, received):
    """State that applied every arrival day in one call."""
    class CaughtUp(SignalState):
        """Named apart, so it has a folder of its own."""

    *_, tables = received.values()
    return stream_jobs.daily_state(spark, tables, M30, CaughtUp)


def test_waiting_days_are_written_together_and_each_leaves_its_signals(spark, received, caught_up):
    assert len({line["folder"] for line in caught_up.store.log}) == 1
    for number, so_far in enumerate(received.values(), 1):
        stored = caught_up.store.read("signals", until=number).select(*SIGNAL_COLUMNS)
        assert_same_rows(stored, pipeline.signals(Inputs(spark, so_far), M30).toPandas())


def test_waiting_days_leave_the_numbered_panel(spark, received, caught_up):
    *_, tables = received.values()
    assert len({line["folder"] for line in caught_up.store.log}) == 1
    panel = pipeline.repaired(Inputs(spark, tables)).toPandas().sort_values(["feed_id", *PANEL_ORDER])
    panel["panel_no"] = panel.groupby("feed_id").cumcount()
    panel["sample_no"] = panel[panel.ts.dt.minute % 30 == 0].groupby("feed_id").cumcount()
    columns = [c for c in panel.columns if c != "source_ts"]
    assert_same_rows(caught_up.numbered_panel().select(*columns), panel[columns])


def test_waiting_days_log_each_change_under_its_own_day(received, caught_up):
    assert len({line["folder"] for line in caught_up.store.log}) == 1
    signals_at = lambda number: {tuple(r) for r in caught_up.store.read("signals", until=number).select("feed_id", "side", "ts").collect()}
    want, before = set(), set()
    for number, day in enumerate(received, 1):
        after = signals_at(number)
        want |= {(day, *s, "added") for s in after - before} | {(day, *s, "removed") for s in before - after}
        before = after
    log = [tuple(r) for r in caught_up.change_log().drop("basket").collect()]
    assert len(log) == len(want) and set(log) == want


def test_trades_equal_one_shot_outcomes_after_every_arrival_day(spark, received):
    *_, tables = received.values()
    seen = set()
    for so_far in received.values():
        state = stream_jobs.daily_state(spark, tables, M5, TradeState, most_days=1)
        expected = label_jobs.signal_outcomes(spark, so_far).toPandas()
        seen |= set(expected["status"])
        assert_same_rows(state.outcomes(), expected)
    assert seen == {"win", "loss", "both", "open", "skipped", "no_bar"}
    assert "removed" in {r.change for r in state.change_log().select("change").distinct().collect()}


def test_waiting_days_are_traded_together_and_each_leaves_its_outcomes(spark, received):
    class CaughtUpTrades(TradeState):
        """Named apart, so it has a folder of its own."""

    *_, tables = received.values()
    state = stream_jobs.daily_state(spark, tables, M5, CaughtUpTrades)
    assert len({line["folder"] for line in state.store.log}) == 1
    for number, so_far in enumerate(received.values(), 1):
        stored = state.store.read("trades", until=number).select(*OUTCOME)
        assert_same_rows(stored, label_jobs.signal_outcomes(spark, so_far).toPandas())


def test_a_late_bar_is_stored_without_the_rest_of_its_day(spark, caught_up, received):
    *_, tables = received.values()
    lines = bar_source.valid_lines(Inputs(spark, tables).raw_bars)
    minutes = lines.select("feed_id", "pair", "ts", F.to_date("received_at")).distinct().count()
    assert caught_up.store.history("bars").count() <= minutes


def test_a_stopped_batch_is_applied_again(spark, received, monkeypatch):
    *_, tables = received.values()
    inp = Inputs(spark, tables)
    state = SignalState(spark, scratch_dir(spark, "stopped"), inp.basket, M30)
    valid = bar_source.valid_lines(inp.raw_bars)
    half = F.col("ts") < "2025-03-05"
    state.apply(valid.where(half), "first")
    before = state.signals().toPandas()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(SignalState, "_compare_signals", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        state.apply(valid.where(~half), "second")
    monkeypatch.setattr("fxstrength.streaming.versions.COMPACT_EVERY", 2)
    again = SignalState(spark, state.store.root, inp.basket, M30)
    assert_same_rows(again.signals(), before)
    for batch in ("second", "first", "second"):
        again.apply(valid.where(~half), batch)
    assert_same_rows(again.signals(), pipeline.signals(inp, M30).toPandas())
    assert again.store.applied() == ["first", "second"] and again.store.log[-1]["whole"]


def test_streamed_signals_and_trades_equal_one_shot_jobs(spark):
    tables = data_dir("sf0.01")
    assert_same_rows(stream_jobs.stream_usd_signals(spark, tables),
                     signal_jobs.usd_signals_m30(spark, tables).toPandas())
    assert_same_rows(stream_jobs.stream_trade_outcomes(spark, tables),
                     label_jobs.signal_outcomes(spark, tables).toPandas())


def test_daily_open_trade_refresh_equals_one_shot_outcomes(spark):
    tables = data_dir("sf0.01")
    assert_same_rows(stream_jobs.refresh_open_trades(spark, tables),
                     label_jobs.signal_outcomes(spark, tables).toPandas())
