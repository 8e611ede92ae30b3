"""Profit curves, backfilled minutes, walk-forward choice and published files on feeds with many signals."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from fxstrength.operators.backfill import backfill_gaps
from fxstrength.operators.equity import equity_curve
from fxstrength.operators.panel import PANEL_ORDER
from fxstrength.plans import file_jobs, label_jobs, pipeline, preset_jobs, signal_jobs, signal_sql
from fxstrength.plans.inputs import Inputs
from fxstrength.plans.publish import publish_run
from fxstrength.sources.files import TRAINING_HEADER, write_repaired_panel_csv
from tests.compare import assert_same_rows, duckdb_rows
from tests.made_feeds import bar_lines, write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("feeds") / "all"), bar_lines())


def test_equity_equals_a_plain_running_sum(spark):
    rng = np.random.default_rng(7)
    rows = pd.DataFrame({"feed_id": rng.integers(1, 4, 800), "exit_ts": pd.Timestamp("2025-03-03") + pd.to_timedelta(rng.permutation(20_000)[:800], "min"),
                         "trades": 1, "pips": rng.choice([-12.0, -7.5, 7.5, 10.0], 800)}).sort_values(["feed_id", "exit_ts"])
    want = rows.assign(equity=rows.groupby("feed_id").pips.cumsum())
    want["drawdown"] = want.groupby("feed_id").equity.cummax().clip(lower=0) - want.equity
    given = spark.createDataFrame(rows).selectExpr("feed_id", "cast(exit_ts as timestamp_ntz) exit_ts", "trades", "pips")
    assert_same_rows(equity_curve(given.repartition(5)), want)


def test_equity_of_labelled_trades(spark, tables):
    got = label_jobs.equity_curve(spark, tables).toPandas()
    done = label_jobs.signal_outcomes(spark, tables).where("status IN ('win', 'loss', 'both')").toPandas()
    assert got.trades.sum() == len(done) > 100
    assert (got.drawdown >= 0).all() and (got.groupby("feed_id").pips.sum() == got.sort_values("exit_ts").groupby("feed_id").equity.last()).all()


def test_moves_after_signals_and_other_bars(spark, tables):
    inp = Inputs(spark, tables)
    bars = inp.basket_bars.toPandas()
    signals = signal_jobs.usd_signals_m5(spark, tables).toPandas()
    want = []
    for i in inp.basket.values():
        own = bars[bars.pair == i.pair]
        for h in (5, 15, 30, 60, 120, 240):
            later = own[["feed_id", "ts", "close"]].assign(ts=own.ts - pd.Timedelta(minutes=h))
            moved = own.merge(later, on=["feed_id", "ts"], suffixes=["", "_later"])
            for side, way in (("buy", i.usd_sign), ("sell", -i.usd_sign)):
                moved["move"] = way * (moved.close_later - moved.close) / i.pip
                after = moved.merge(signals[signals.side == side][["feed_id", "ts"]]).move
                want.append((side, i.pair, h, len(after), after.mean(), (after > 0).mean(), len(moved), moved.move.mean()))
    got = label_jobs.signal_event_study(spark, tables)
    assert sum(r[3] for r in want) > 100
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_each_currency_against_all_others(spark, tables):
    inp = Inputs(spark, tables)
    panel = pipeline.repaired(inp).where("minute(ts) % 30 = 0").toPandas().sort_values(["feed_id", *PANEL_ORDER])
    values = {"USD": panel.eur * 0 + 1} | {i.ccy: panel[i.ccy.lower()] ** -i.usd_sign for i in inp.basket.values()}
    want = []
    for x in values:
        distance = 0
        for y in values.keys() - {x}:
            rate = values[x] / values[y]
            mean = rate.groupby(panel.feed_id).rolling(33, min_periods=1).mean().droplevel(0)
            distance += 100 * (rate - mean) / mean / 7
        want.append(panel[["feed_id", "ts", "synthetic"]].assign(ccy=x, strength=distance))
    want = pd.concat(want)
    assert (want.groupby(["feed_id", "ccy"]).strength.first() == 0).all()
    assert_same_rows(signal_jobs.eight_currency_strength(spark, tables), want, key=["feed_id", "ts", "synthetic", "ccy"])


@pytest.mark.parametrize("name", ["threshold_breaches", "breach_gaps", "usd_signals_m30", "signal_preview"])
def test_signals_equal_their_sql_where_there_are_many(spark, tables, name):
    want = duckdb_rows(getattr(signal_sql, f"{name.upper()}_SQL"), tables)
    assert len(want) > 10
    assert_same_rows(getattr(signal_jobs, name)(spark, tables), want)


def test_signal_files_hold_every_signal(spark, tables):
    want = duckdb_rows(signal_sql.SIGNAL_FILES_ROUNDTRIP_SQL, tables)
    assert len(want) > 10
    assert_same_rows(file_jobs.signal_files_roundtrip(spark, tables), want)


def test_panel_files_are_in_time_order(spark, tables, tmp_path):
    path = str(tmp_path / "panel")
    panel = pipeline.repaired(Inputs(spark, tables))
    write_repaired_panel_csv(panel.repartition(7), path)
    for feed in (1, 2):
        folder = os.path.join(path, f"feed_id={feed}")
        parts = [pd.read_csv(os.path.join(folder, name)) for name in sorted(os.listdir(folder)) if name.startswith("part-")]
        rows = pd.concat(parts)
        assert len(rows) == panel.where(f"feed_id = {feed}").count()
        assert list(zip(rows.time, rows.synthetic)) == sorted(zip(rows.time, rows.synthetic))


def test_missing_minutes_take_the_median_of_the_other_feeds(spark):
    rng = np.random.default_rng(8)
    bars = [(feed, pair, dt.datetime(2025, 3, 7, 22) + dt.timedelta(minutes=m), 3.0 + feed, 1.0 + feed, 2.0 + feed + m / 1000)
            for feed in range(1, 5) for pair in ("EURUSD", "USDJPY") for m in range(300)
            if rng.random() < 0.5 and not (feed == 1 and 20 < m < 270) and not 280 < m < 290]
    have = {(f, p, t): (h, lo, c) for f, p, t, h, lo, c in bars}
    want = []
    for feed in range(1, 5):
        for pair in ("EURUSD", "USDJPY"):
            own = [t for f, p, t in have if (f, p) == (feed, pair)]
            for ts in pd.date_range(min(own), max(own), freq="min"):
                others = [have[f, pair, ts] for f in range(1, 5) if (f, pair, ts) in have]
                if (feed, pair, ts) not in have and others:
                    want.append((feed, pair, ts, *np.median(others, axis=0), len(others)))
    given = spark.createDataFrame(bars, "feed_id long, pair string, ts timestamp_ntz, high double, low double, close double")
    got = backfill_gaps(given)
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_later_trades_never_change_a_choice(spark):
    rng = np.random.default_rng(9)
    ts = pd.Timestamp("2025-03-03") + pd.to_timedelta(rng.integers(0, 60 * 24 * 50, 3000), "min")
    trades = pd.DataFrame({"feed_id": rng.integers(1, 3, 3000), "side": rng.choice(["buy", "sell"], 3000), "preset": rng.choice(list("abc"), 3000), "ts": ts,
                           "exit_ts": ts + pd.to_timedelta(rng.integers(1, 20_000, 3000), "min"), "status": rng.choice(["win", "loss", "both", "skipped"], 3000)})
    monday = lambda t: t.dt.normalize() - pd.to_timedelta(t.dt.dayofweek, "D")
    decided, want = trades[trades.status.isin(["win", "loss"])], []
    for (feed, side, week), _ in trades.groupby(["feed_id", "side", monday(trades.ts)]):
        own = decided[(decided.feed_id == feed) & (decided.side == side)]
        past = own[own.exit_ts < week].groupby("preset").status.agg(n="size", rate=lambda s: (s == "win").mean()).reset_index()
        past = past[past.n >= 10].sort_values(["rate", "n", "preset"], ascending=[False, False, True])
        if len(past):
            best = past.iloc[0]
            status = own[(own.preset == best.preset) & (monday(own.ts) == week)].status
            wins, losses = (status == "win").sum(), (status == "loss").sum()
            want.append((feed, side, week.date(), best.preset, best.n, best.rate, wins, losses, wins / (wins + losses) if wins + losses else None))
    given = spark.createDataFrame(trades).selectExpr("feed_id", "side", "preset", "cast(ts as timestamp_ntz) ts", "cast(exit_ts as timestamp_ntz) exit_ts", "status")
    got = preset_jobs.walk_forward(given)
    assert len(want) > 10
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_published_files_follow_the_latest_run(spark, tables, tmp_path):
    base = str(tmp_path / "published")

    def read(path):
        with open(os.path.join(base, path)) as file:
            return file.read().splitlines()

    first = publish_run(spark, tables, base).toPandas()
    assert len(first) == 2 * 4 and (first.rows > 0).sum() >= 6
    for r in first.itertuples():
        lines = read(r.path)
        if r.dataset == "training":
            assert lines.pop(0).split(",") == TRAINING_HEADER
        else:
            assert all(len(line.split(",")) == 10 for line in lines) and lines == sorted(lines)
        assert len(lines) == r.rows
    assert {r.path for r in first.itertuples()} == {f"{f}/{n}" for f in (1, 2) for n in (
        "Buy_USD_MA33_M5_Tr15_Thr121.csv", "Sell_USD_MA33_M5_Tr15_Thr121.csv", "out_b.csv", "out_s.csv")}
    before = {path: read(path) for path in [*first.path, "manifest.csv"]}
    publish_run(spark, tables, base)
    assert {path: read(path) for path in before} == before

    lines = bar_lines(seed=2)
    other = write_tables(str(tmp_path / "other"), lines.filter(pc.equal(lines["feed_id"], 2)))
    second = publish_run(spark, other, base).toPandas()
    assert set(second.feed_id) == {2}
    assert [read(f"1/{n}") for n in ("Buy_USD_MA33_M5_Tr15_Thr121.csv", "out_b.csv")] == [[], [",".join(TRAINING_HEADER)]]
    assert read("2/Sell_USD_MA33_M5_Tr15_Thr121.csv") != before["2/Sell_USD_MA33_M5_Tr15_Thr121.csv"]
