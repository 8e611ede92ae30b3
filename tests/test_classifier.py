"""Win classifiers: time split and held-out accuracy on a learnable rule."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from fxstrength.operators.classifier import score_held_out, split_by_time
from fxstrength.operators.training import FEATURES, LABELS


def _table(spark, n=400):
    # Made-up training rows: every label is 1 exactly when the EUR strength is positive.
    rng = random.Random(9)
    rows = []
    for i in range(n):
        side = "buy" if i % 2 else "sell"
        feats = [rng.uniform(-40, 40) for _ in FEATURES]
        labels = [int(feats[0] > 0)] * len(LABELS)
        rows.append((1, side, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=150 * i), *feats,
                     float(rng.randint(0, 1439)), float(rng.randint(122, 900)), *labels))
    schema = ("feed_id long, side string, ts timestamp, " + ", ".join(f"{c} double" for c in FEATURES)
              + ", time_day double, time_diff double, " + ", ".join(f"{c} int" for c in LABELS))
    return spark.createDataFrame(rows, schema).withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def test_latest_fifth_is_held_out(spark):
    split = split_by_time(_table(spark)).collect()
    for side in ("buy", "sell"):
        rows = sorted((r for r in split if r["side"] == side), key=lambda r: r["ts"])
        held = [r["held_out"] for r in rows]
        assert held == [False] * 160 + [True] * 40


def test_held_out_accuracy_on_a_learnable_rule(spark):
    scored = score_held_out(_table(spark)).collect()
    assert len(scored) == 2 * 40 * len(LABELS)
    accuracy = sum(r["label"] == r["prediction"] for r in scored) / len(scored)
    assert accuracy >= 0.9
    assert all(0.0 <= r["p_win"] <= 1.0 for r in scored)


def test_fits_read_rows_in_few_parts_however_many_the_input_has(spark, monkeypatch):
    parts = []
    fit = Pipeline.fit
    monkeypatch.setattr(Pipeline, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    scored = score_held_out(_table(spark).repartition(64).cache(), sides=["buy"])
    assert scored.count() == 40 * len(LABELS)
    assert len(parts) == len(LABELS) and max(parts) <= spark.sparkContext.defaultParallelism
