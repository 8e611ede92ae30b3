"""Jobs on tables laid out or filled in ways that the plain test tables are not."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from fxstrength.functions.columns import bar_timestamp
from fxstrength.operators.sequence import trailing_window
from fxstrength.plans import signal_jobs, stream_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_streams_read_a_folder_of_part_files(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("fx_feeds", "fx_instruments", "strategy_presets"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), tmp_path)
    bars = spark.read.parquet(os.path.join(source, "fx_bars.parquet"))
    bars.repartition(3).write.parquet(str(tmp_path / "fx_bars.parquet"))
    want = signal_jobs.clean_bars(spark, source)
    assert want.count() > 0
    for folder in (source, str(tmp_path)):
        got = stream_jobs.stream_clean_bars(spark, folder)
        assert_same_rows(got.select(*want.columns), want.toPandas())


def test_windows_longer_than_a_chunk(spark):
    rows = spark.range(300).select(F.lit(1).alias("feed"), F.timestamp_add("MINUTE", F.col("id"), F.lit("2025-01-01").cast("timestamp_ntz")).alias("ts"), "id")
    got = trailing_window(rows, ["feed"], ["ts"], 99, lambda w: [F.sum("id").over(w.rowsBetween(-99, 0)).alias("s")], chunk_rows=16)
    want = rows.withColumn("s", F.sum("id").over(Window.partitionBy("feed").orderBy("ts").rowsBetween(-99, 0)))
    assert sorted(got.select("id", "s").collect()) == sorted(want.select("id", "s").collect())


def test_times_with_a_trailing_line_break_are_malformed(spark):
    rows = spark.createDataFrame([("2025.03.03", "09:05"), ("2025.03.03", "09:05\n"), ("2025.03.03\n", "09:05")], "d string, t string")
    assert [r[0] is not None for r in rows.select(bar_timestamp(F.col("d"), F.col("t"))).collect()] == [True, False, False]
