"""Trade labelling: hand-worked cases, overlap, position pairing and a brute-force first touch."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fxstrength.operators import outcomes as oc
from fxstrength.operators import training
from fxstrength.sources.parameters import PANEL_CCYS, Instrument
from tests.helpers import bars_df

T0 = dt.datetime(2025, 3, 4, 10, 0)
ONE = {"EUR": Instrument("AAABBB", "EUR", 1, 1.0, 1.0, 10.0)}


def _minute(m):
    return T0 + dt.timedelta(minutes=m)


def _signals(spark, rows):
    df = spark.createDataFrame(rows, "feed_id long, side string, ts timestamp")
    return df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def _label(spark, basket, signal_rows, bar_rows):
    signals = _signals(spark, signal_rows)
    bars = bars_df(spark, bar_rows)
    entries = oc.trade_entries(signals, bars, basket)
    touches = oc.first_touch(entries, bars)
    admitted = oc.admit(touches)
    return oc.outcomes(entries, touches, admitted)


CASES = [  # side, bars as (minute, high, low), status, result log
    ("buy", [(1, 112, 100)], "win", [1]),
    ("buy", [(1, 100, 90)], "loss", [0]),
    ("sell", [(1, 100, 88)], "win", [1]),
    ("sell", [(1, 110, 100)], "loss", [0]),
    ("buy", [(1, 112, 90)], "both", [0, 1]),
    ("sell", [(1, 110, 88)], "both", [1, 0]),
    ("buy", [(1, 111, 91)], "open", [0]),
    ("sell", [(0, 150, 50)], "open", [-1]),
    ("buy", None, "no_bar", []),
]


def test_outcome_cases(spark):
    signal_rows, bar_rows = [], []
    for feed, (side, bars, _, _) in enumerate(CASES):
        signal_rows.append((feed, side, _minute(0)))
        if bars is None:
            bar_rows.append((feed, "AAABBB", _minute(1), 100.0, 100.0, 100.0))
            continue
        if all(m != 0 for m, _, _ in bars):
            bar_rows.append((feed, "AAABBB", _minute(0), 100.0, 100.0, 100.0))
        bar_rows += [(feed, "AAABBB", _minute(m), float(h), float(lo), 100.0) for m, h, lo in bars]
    out = _label(spark, ONE, signal_rows, bar_rows)
    got = {r["feed_id"]: r for r in out.collect()}
    log = oc.result_log(out).orderBy("feed_id", "position").collect()
    for feed, (side, _, status, results) in enumerate(CASES):
        assert got[feed]["status"] == status, (feed, CASES[feed], got[feed])
        assert [r["label"] for r in log if r["feed_id"] == feed] == results, CASES[feed]
    assert got[0]["entry"] == 101.0 and got[2]["entry"] == 99.0


def test_negative_sign_buy_enters_below_close(spark):
    basket = {"EUR": Instrument("AAABBB", "EUR", -1, 1.0, 1.0, 10.0)}
    bars = [(0, "AAABBB", _minute(0), 100.0, 100.0, 100.0), (0, "AAABBB", _minute(1), 100.0, 88.0, 100.0)]
    row = _label(spark, basket, [(0, "buy", _minute(0))], bars).first()
    assert row["entry"] == 99.0 and row["status"] == "win" and row["label"] == 1


SEVEN = {c: Instrument(f"{c}USD", c, 1, 1.0, 1.0, 10.0) for c in PANEL_CCYS}


def test_overlap_skip_and_position_pairing(spark):
    # Buys A, B, C at minutes 0, 1, 2 on all seven pairs with the same bars.
    signal_rows = [(0, "buy", _minute(m)) for m in (0, 1, 2)]
    shape = [(0, 100, 100), (1, 100, 100), (2, 112, 100), (3, 100, 90)]
    bar_rows = [(0, i.pair, _minute(m), float(h), float(lo), 100.0) for i in SEVEN.values() for m, h, lo in shape]
    out = _label(spark, SEVEN, signal_rows, bar_rows)
    eur = {r["ts"]: r for r in out.where(F.col("pair") == "EURUSD").collect()}
    assert [eur[_minute(m)]["status"] for m in (0, 1, 2)] == ["win", "skipped", "loss"]
    log = oc.result_log(out).where(F.col("pair") == "EURUSD").orderBy("position").collect()
    assert [(r["signal_ts"], r["label"]) for r in log] == [(_minute(1), -1), (_minute(0), 1), (_minute(2), 0)]
    strengths = {c.lower(): 1.0 for c in PANEL_CCYS}
    sig = spark.createDataFrame(
        [(0, "buy", _minute(m), *strengths.values(), 30.0) for m in (0, 1, 2)],
        "feed_id long, side string, ts timestamp, " + ", ".join(f"{c} double" for c in strengths)
        + ", gap_minutes double").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    positional = training.positional_training_table(sig, oc.result_log(out), SEVEN).collect()
    assert [(r["ts"], r["res_eur"]) for r in positional] == [(_minute(1), 1), (_minute(2), 0)]
    keyed = training.complete_cases(training.label_matrix(out, SEVEN)).collect()
    assert sorted((r["ts"], r["res_eur"]) for r in keyed) == [(_minute(0), 1), (_minute(2), 0)]


def test_first_touch_matches_brute_force_over_years(spark):
    """Random walks over two years with sparse bars exercise every search level."""
    rng = random.Random(5)
    bar_rows, signal_rows = [], []
    for feed in range(3):
        t = dt.datetime(2023, 12, 20)
        price = 100.0
        for _ in range(1500):
            t += dt.timedelta(minutes=rng.choice([1, 1, 3, 59, 61, 1440, 20000]))
            price += rng.uniform(-2, 2)
            wick = rng.choice([0.5, 1.0, 3.0, 12.0])
            bar_rows.append((feed, "AAABBB", t, price + wick, price - wick, price))
        for r in rng.sample(bar_rows[-1500:], 60):
            signal_rows.append((feed, rng.choice(["buy", "sell"]), r[2]))
    signals = _signals(spark, sorted(set(signal_rows)))
    bars = bars_df(spark, bar_rows)
    basket = {"EUR": Instrument("AAABBB", "EUR", 1, 1.0, 1.0, 10.0)}
    entries = oc.trade_entries(signals, bars, basket)
    got = {(r["feed_id"], r["side"], r["ts"]): (r["exit_ts"], r["hit_lower"], r["hit_upper"])
           for r in oc.first_touch(entries, bars).collect()}
    by_feed = {}
    for feed, _, t, h, lo, c in bar_rows:
        by_feed.setdefault(feed, []).append((t, h, lo, c))
    for e in entries.collect():
        later = [b for b in sorted(by_feed[e["feed_id"]]) if b[0] > e["ts"]
                 and (b[2] < e["lower"] or b[1] > e["upper"])]
        want = (later[0][0], later[0][2] < e["lower"], later[0][1] > e["upper"]) if later else (None, False, False)
        assert got[(e["feed_id"], e["side"], e["ts"])] == want


def test_presets_never_block_each_other(spark):
    rows = [(preset, 0, "buy", _minute(m), "AAABBB", None if end is None else _minute(end)) for preset, trades in {
        "a": [(0, 5), (3, 4), (5, None), (9, 10)], "b": [(1, 3), (3, 9), (4, 6)]}.items() for m, end in trades]
    touches = spark.createDataFrame(rows, "preset string, feed_id long, side string, ts timestamp_ntz, pair string, exit_ts timestamp_ntz")
    got = {(r["preset"], r["ts"]): r["admitted"] for r in oc.admit(touches, ["preset", "feed_id"]).collect()}
    assert got == {("a", _minute(0)): True, ("a", _minute(3)): False, ("a", _minute(5)): True, ("a", _minute(9)): False,
                   ("b", _minute(1)): True, ("b", _minute(3)): True, ("b", _minute(4)): False}
