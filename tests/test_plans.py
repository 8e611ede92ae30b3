"""Physical-plan checks: no single-partition windows, pushed-down scans, Python only for admission."""

from __future__ import annotations

from fxstrength.operators import outcomes as oc
from fxstrength.operators.clocks import shifted_gaps
from fxstrength.operators.quality import frozen_price_runs
from fxstrength.operators.rollup import rollup_bars
from fxstrength.plans import pipeline, stream_jobs
from fxstrength.plans.inputs import Inputs
from fxstrength.plans.label_jobs import Labelling
from fxstrength.sources.bars import clean_bars
from fxstrength.sources.parameters import M5, M30
from fxstrength.streaming.trades import TradeState
from tests.conftest import data_dir
from tests.helpers import BASKET


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_signal_plan_has_no_single_partition_exchange_or_python(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    for df in (pipeline.aligned(inp), pipeline.repaired(inp), pipeline.strength(inp, M30),
               pipeline.signals(inp, M30)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_bar_dedup_is_a_hash_aggregate_with_pruned_scan(spark):
    inp = Inputs(spark, data_dir("sf0.01"))
    plan = _plan(inp.clean)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    # The long trailing field of a bar line is never read by the scan.
    assert "extra:string" not in plan


def test_only_admission_runs_python(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    lab = Labelling(inp, pipeline.signals(inp, M5))
    touches_plan = _plan(oc.first_touch(lab.entries, lab.bars))
    assert "Python" not in touches_plan and "SinglePartition" not in touches_plan
    # Crossing bars are many: they are reduced where they are found, never sorted.
    assert "SortAggregate" not in touches_plan
    admit_plan = _plan(oc.admit(lab.touches))
    assert "FlatMapGroupsInPandas" in admit_plan


def test_bar_lines_are_shuffled_as_lines(spark):
    """The lines of a pair's day meet first; the aggregate's buffers, several times their size, stay in the task."""
    plan = _plan(clean_bars(Inputs(spark, data_dir("sf0.001")).raw_bars))
    assert plan.count("Exchange") == 1
    assert "max_by" in plan[:plan.index("Exchange")] and "max_by" not in plan[plan.index("Exchange"):]


def test_longer_bars_are_made_where_a_day_lies(spark):
    assert _plan(rollup_bars(Inputs(spark, data_dir("sf0.001")).clean_days)).count("Exchange") == 1


def test_frozen_runs_shuffle_bars_once(spark):
    """After the bars only the few stretches at the ends of days are shuffled."""
    assert _plan(frozen_price_runs(Inputs(spark, data_dir("sf0.001")).clean_days)).count("Exchange") == 2


def test_medians_are_taken_before_bars_are_compared(spark):
    """One median serves all bars of a group, so it is not worked out for each of them."""
    bars = spark.createDataFrame([], "feed_id long, pair string, ts timestamp_ntz, close double")
    plan = _plan(shifted_gaps(bars, BASKET))
    assert "middle" not in plan[:plan.index("Generate explode(_own")]


def test_one_call_admits_the_trades_of_all_presets(spark):
    touches = spark.createDataFrame([], "preset string, feed_id long, side string, ts timestamp_ntz, pair string, exit_ts timestamp_ntz")
    call = next(line for line in _plan(oc.admit(touches, ["preset", "feed_id"])).splitlines() if "FlatMapGroupsInPandas" in line)
    assert "preset" not in call[:call.index("]")]


def test_followed_trades_shuffle_recent_bars_once(spark):
    state = stream_jobs.streamed_state(spark, data_dir("sf0.001"), M5, TradeState)
    state.store.begin("next")
    since = spark.createDataFrame([], "feed_id long, _since date")
    plan = _plan(state._bars_since(since))
    assert "Exchange hashpartitioning(feed_id" in plan and "day#" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(feed_id" in line and " ts#" in line]
