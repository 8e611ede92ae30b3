"""Longer bars, clock shifts, currency rotation, barrier distances and dense training rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fxstrength.operators import clocks
from fxstrength.operators.quality import frozen_price_runs
from fxstrength.plans import label_jobs, pipeline, signal_jobs, study_jobs, study_sql
from fxstrength.plans.inputs import Inputs
from fxstrength.sources.parameters import M5
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tests.helpers import BASKET
from tests.made_feeds import bar_lines, write_tables

TRADE = ["feed_id", "side", "ts"]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("studies") / "all"), bar_lines())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_longer_bars_equal_their_sql(spark, scale):
    folder = data_dir(scale)
    got = study_jobs.rollup_bars(spark, folder)
    assert_same_rows(got, duckdb_rows(study_sql.ROLLUP_BARS_SQL, folder))


def test_shifted_clock_is_found(spark):
    rng = np.random.default_rng(3)
    price = 1 + np.cumsum(rng.normal(0, 0.001, 4000)).round(5)
    late = {1: 0, 2: 0, 3: 90, 4: 0}
    bars = [(feed, pair, dt.datetime(2025, 3, 3) + dt.timedelta(minutes=int(m) + shift), float(price[m]) + rng.normal(0, 0.0002))
            for feed, shift in late.items() for pair in ("EURUSD", "USDJPY") for m in range(0, 4000, 5) if rng.random() < 0.8]
    frame = pd.DataFrame(bars, columns=["feed_id", "pair", "ts", "close"])
    pip, want = {"EURUSD": 0.0001, "USDJPY": 0.01}, []
    for feed in late:
        own, others = frame[frame.feed_id == feed], frame[frame.feed_id != feed]
        medians = others.groupby(["pair", "ts"]).close.median().reset_index()
        for shift in range(-720, 721, 30):
            met = own.merge(medians.assign(ts=medians.ts - pd.Timedelta(minutes=shift)), on=["pair", "ts"], suffixes=["", "_other"])
            want.append((feed, shift, len(met), ((met.close - met.close_other).abs() / met.pair.map(pip)).mean()))
    given = spark.createDataFrame(bars, "feed_id long, pair string, ts timestamp_ntz, close double")
    gaps = clocks.shifted_gaps(given, BASKET)
    assert_same_rows(gaps, pd.DataFrame(want, columns=gaps.columns))
    assert {r.feed_id: r.shift_minutes for r in clocks.best_shifts(gaps).collect()} == {feed: -shift for feed, shift in late.items()}


def test_clock_check_covers_newly_delivered_files(spark):
    rows = study_jobs.feed_clock_check(spark, data_dir("sf0.01")).collect()
    assert len(rows) > 1 and all(r.shift_minutes % 30 == 0 and r.compared > 0 for r in rows)


def test_rotation_holds_the_strongest_against_the_weakest(spark, tables):
    strengths = signal_jobs.eight_currency_strength(spark, tables).where("NOT synthetic").toPandas()
    inp = Inputs(spark, tables)
    closes = pipeline.aligned(inp).toPandas().set_index(["feed_id", "ts"])
    value = lambda feed, ts, ccy: 1.0 if ccy == "USD" else closes.loc[(feed, ts), ccy.lower()] ** -inp.basket[ccy].usd_sign
    want = []
    for feed, own in strengths.groupby("feed_id"):
        wide = own.pivot(index="ts", columns="ccy", values="strength").sort_index().iloc[1:]
        picks = [(ts, max(sorted(row.index), key=row.get), min(sorted(row.index, reverse=True), key=row.get)) for ts, row in wide.iterrows()]
        starts = [i for i in range(len(picks)) if i == 0 or picks[i][1:] != picks[i - 1][1:]]
        for i, after in zip(starts, [*starts[1:], len(picks)], strict=True):
            ts, bought, sold = picks[i]
            end = picks[min(after, len(picks) - 1)][0]
            rate = lambda at: value(feed, at, bought) / value(feed, at, sold)
            want.append((feed, ts, end, bought, sold, after - i, 100 * (rate(end) / rate(ts) - 1)))
    got = study_jobs.strength_rotation(spark, tables)
    assert len(want) > 20
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_barrier_distances_agree_with_single_labellings(spark, tables):
    got = study_jobs.barrier_sweep(spark, tables).toPandas()
    assert len(got) == 7 * 2 * 36 and not got.duplicated(["pair", "side", "target", "stop"]).any()
    assert np.allclose(got.pips, got.wins * got.target - (got.trades - got.wins) * got.stop)
    inp = Inputs(spark, tables)
    same = got[(got.target == got.stop) & (got.target == got.pair.map({i.pair: i.target_pips for i in inp.basket.values()}))]
    done = label_jobs.signal_outcomes(spark, tables).where("status IN ('win', 'loss', 'both')").toPandas()
    want = done.groupby(["pair", "side"]).label.agg(["size", "sum"])
    assert len(same) > 0 and same.trades.sum() > 50
    for r in same.itertuples():
        assert (r.trades, r.wins) == tuple(want.loc[(r.pair, r.side)] if (r.pair, r.side) in want.index else (0, 0))


def test_unequal_barriers_equal_a_walk_over_the_bars(spark, tables):
    inp = Inputs(spark, tables)
    bars = {key: own.sort_values("ts") for key, own in inp.basket_bars.toPandas().groupby(["feed_id", "pair"])}
    entries = label_jobs.trade_entries(spark, tables).toPandas().sort_values("ts")
    entries = entries[entries.pair.isin(["EURUSD", "USDJPY"]) & entries.entry.notna()]
    pip, target, stop = {i.pair: i.pip for i in inp.basket.values()}, 30.0, 10.0
    found, busy = {}, {}
    for e in entries.itertuples():
        series = (e.feed_id, e.pair, e.side)
        if busy.get(series, e.ts) > e.ts:
            continue
        up, down = (target, stop) if e.dir > 0 else (stop, target)
        later = bars[e.feed_id, e.pair]
        later = later[(later.ts > e.ts) & ((later.low < e.entry - down * pip[e.pair]) | (later.high > e.entry + up * pip[e.pair]))]
        busy[series] = later.ts.iloc[0] if len(later) else pd.Timestamp.max
        if len(later):
            fell = later.low.iloc[0] < e.entry - down * pip[e.pair]
            trades, wins = found.get((e.pair, e.side), (0, 0))
            found[e.pair, e.side] = trades + 1, wins + (fell == (e.dir < 0))
    got = study_jobs.barrier_sweep(spark, tables).where(f"target = {target} AND stop = {stop}").collect()
    assert {(r.pair, r.side): (r.trades, r.wins) for r in got if r.pair in ("EURUSD", "USDJPY") and r.trades} == found and found


def test_dense_rows_hold_the_training_rows_of_signals(spark, tables):
    dense = study_jobs.dense_training_table(spark, tables).toPandas()
    assert not dense.duplicated(TRADE).any() and dense.filter(like="res_").isin([0, 1]).all().all()
    inp = Inputs(spark, tables)
    strength = pipeline.strength(inp, M5).toPandas()
    observed = strength[~strength.synthetic][["feed_id", "ts"]]
    signals = label_jobs.training_tables(spark, tables).toPandas().merge(observed)
    # A signal that met an open trade has no label of its own; all others agree.
    assert len(signals) > 10 and len(signals.merge(dense)) == len(signals)
    for side, breached in (("buy", strength.basket < -M5.threshold), ("sell", strength.basket > M5.threshold)):
        own = dense[dense.side == side].sort_values("ts")
        last = strength[breached][["feed_id", "ts"]].drop_duplicates().sort_values("ts").assign(last=lambda x: x.ts)
        met = pd.merge_asof(own, last, on="ts", by="feed_id", allow_exact_matches=False)
        assert np.allclose(met.time_diff.astype(float), (met.ts - met["last"]).dt.total_seconds() / 60, equal_nan=True)


def test_frozen_runs_go_on_over_midnight(spark):
    start = dt.datetime(2025, 3, 3, 23, 40)
    # Feed 1 stands still over three days, feed 2 moves once after midnight, feed 3 changes its price there.
    bars = [(1, start + dt.timedelta(minutes=m), 1.5, 1.5) for m in range(0, 3000, 60)]
    bars += [(2, start + dt.timedelta(minutes=m), 1.5, 1.6 if m == 20 else 1.5) for m in range(60)]
    bars += [(3, start + dt.timedelta(minutes=m), *[1.5 if m < 20 else 1.6] * 2) for m in range(50)]
    given = (spark.createDataFrame(bars, "feed_id long, ts timestamp_ntz, close double, high double")
             .selectExpr("*", "'EURUSD' pair", "close open", "close low", "to_date(ts) day"))
    got = sorted(tuple(r) for r in frozen_price_runs(given).collect())
    at = lambda m: start + dt.timedelta(minutes=m)
    assert got == [(1, "EURUSD", at(0), at(2940), 50, 1.5), (2, "EURUSD", at(21), at(59), 39, 1.5), (3, "EURUSD", at(20), at(49), 30, 1.6)]
