"""Loading the Parquet tables a job reads, by name, from one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BARS = "fx_bars"
FILE_LINES = "fx_file_lines"
FEEDS = "fx_feeds"
INSTRUMENTS = "fx_instruments"
PRESETS = "strategy_presets"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
