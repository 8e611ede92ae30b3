"""Hand-worked cases for gap repair, strength and signal debouncing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxstrength.operators.panel import repaired_panel
from fxstrength.operators.signals import usd_signals
from fxstrength.sources.parameters import Instrument, strength_expr
from tests.helpers import aligned_df, ts

GAP_CASES = [
    ("10:03", "10:07", "10:05"),
    ("10:28", "10:32", "10:30"),
    ("10:04", "10:09", "10:05"),
    ("10:03", "10:05", None),
    ("10:58", "11:02", None),
    ("10:03", "10:12", None),
    ("10:03", "10:17", "10:05"),
    ("10:03", "11:07", "11:05"),
    ("10:30", "10:37", "10:30"),
]


def test_gap_repair_cases(spark):
    rows = []
    for feed, (prev, cur, _) in enumerate(GAP_CASES):
        rows.append((feed, ts(f"2025-03-04 {prev}"), *[1.0] * 7))
        rows.append((feed, ts(f"2025-03-04 {cur}"), *[2.0] * 7))
    panel = repaired_panel(aligned_df(spark, rows))
    fills = {r["feed_id"]: r for r in panel.where(F.col("synthetic")).collect()}
    for feed, (_, _, want) in enumerate(GAP_CASES):
        if want is None:
            assert feed not in fills, GAP_CASES[feed]
        else:
            assert fills[feed]["ts"] == ts(f"2025-03-04 {want}"), GAP_CASES[feed]
            assert all(fills[feed][c] == 1.5 for c in ["eur", "cad", "gbp", "jpy", "nzd", "chf", "aud"])
    # A fill on an observed minute keeps both rows.
    dup = panel.where(F.col("feed_id") == 8).where(F.col("ts") == ts("2025-03-04 10:30")).count()
    assert dup == 2


@pytest.mark.parametrize("close,avg,plus,minus", [
    (1.0000, 1.0000, 0.0, 0.0),
    (1.0030, 1.0015, 10.0, -20.0),
    (1.0060, 1.0030, 20.0, -40.0),
    (1.0000, 1.0030, -20.0, 40.0),
])
def test_strength_formula(spark, close, avg, plus, minus):
    df = spark.createDataFrame([(close, avg)], "c double, s double")
    pos = Instrument("USDXXX", "XXX", 1, 0.0001, 1.0, 10.0)
    neg = Instrument("XXXUSD", "XXX", -1, 0.0001, 1.0, 10.0)
    row = df.select(strength_expr(F.col("c"), F.col("s"), 3, pos).alias("p"),
                    strength_expr(F.col("c"), F.col("s"), 3, neg).alias("n")).first()
    assert row["p"] == pytest.approx(plus, abs=1e-6)
    assert row["n"] == pytest.approx(minus, abs=1e-6)


def _strength_rows(spark, breaches):
    base = dt.datetime(2025, 3, 4, 0, 0)
    rows = [(1, base + dt.timedelta(minutes=m), False, base + dt.timedelta(minutes=m), basket)
            for m, basket in breaches]
    df = spark.createDataFrame(rows, "feed_id long, ts timestamp, synthetic boolean, source_ts timestamp, basket double")
    return (df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
            .withColumn("source_ts", F.col("source_ts").cast("timestamp_ntz")))


def test_signals_debounce_from_previous_breach(spark):
    sells = [(0, 30.0), (30, 26.0), (150, 40.0), (271, 25.5), (393, 30.0)]
    signals = usd_signals(_strength_rows(spark, sells), 25.0, 121).collect()
    assert [(r["side"], r["ts"].hour * 60 + r["ts"].minute, r["gap_minutes"]) for r in signals] == [
        ("sell", 393, 122.0)]
    # A buy breach does not change the sell side; exactly 25 is no breach.
    more = sells + [(300, -26.0), (500, 25.0)]
    signals = usd_signals(_strength_rows(spark, more), 25.0, 121).collect()
    assert [(r["side"], r["ts"].hour * 60 + r["ts"].minute) for r in signals] == [("sell", 393)]
