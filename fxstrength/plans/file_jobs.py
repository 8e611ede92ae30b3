"""Jobs that write the programs' hand-off files and read them back.

Each job takes ``(spark, tables_dir)``, writes under a new folder of the
session's checkpoint directory and returns the rows as read back, so the
result shows exactly what a reader of the files receives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrength.operators import backfill
from fxstrength.plans import pipeline
from fxstrength.plans.inputs import Inputs
from fxstrength.session import cut_lineage, scratch_dir, tune
from fxstrength.sources import bars, files
from fxstrength.sources.bar_text import parse_bar_text
from fxstrength.sources.parameters import M30
from fxstrength.sources.tables import FILE_LINES, read_table


def signal_files_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M30 signals written as headerless ten-field CSV per feed and side, then read back."""
    signals = pipeline.signals(Inputs(spark, tables_dir), M30)
    path = scratch_dir(spark, "signal_files")
    files.write_signal_files(signals, path)
    return files.signal_roundtrip_rows(files.read_signal_files(spark, path))


def signals_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M30 signals as ``[a,b,...]`` text lines, one folder per feed and side, read back."""
    signals = pipeline.signals(Inputs(spark, tables_dir), M30)
    path = scratch_dir(spark, "signal_text")
    files.write_signal_text(signals, path)
    return files.read_signal_text(spark, path)


def panel_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aligned panel (before repair) as CSV with a header, one folder per feed, read back."""
    aligned = pipeline.aligned(Inputs(spark, tables_dir))
    path = scratch_dir(spark, "panel_csv")
    files.write_panel_csv(aligned, path)
    return files.read_panel_csv(spark, path)


def import_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars from the text lines of CSV bar files; writes the clean and quarantine tables."""
    raw = parse_bar_text(read_table(tune(spark), tables_dir, FILE_LINES))
    out = scratch_dir(spark, "import_bar_files")
    clean_path = os.path.join(out, "clean")
    clean = bars.latest_version(bars.valid_lines(raw), several_files=True)
    bars.write_bar_tables(clean, bars.quarantine(raw), clean_path, os.path.join(out, "quarantine"))
    return bars.read_clean_table(spark, clean_path).drop("tick_volume")


def all_basket_bars(inp: Inputs) -> DataFrame:
    """Bars of the basket pairs from both the bar table and the bar files, materialised."""
    columns = ["feed_id", "pair", "ts", "high", "low", "close"]
    pairs = F.col("pair").isin([i.pair for i in inp.basket.values()])
    raw = parse_bar_text(read_table(inp.spark, inp.tables_dir, FILE_LINES))
    imported = bars.latest_version(bars.valid_lines(raw).where(pairs), several_files=True).select(*columns)
    clean = inp.basket_bars.select(*columns)
    return cut_lineage(clean.unionByName(imported.join(clean, ["feed_id", "pair", "ts"], "left_anti")), "all-bars")


def backfill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes that a feed lacks, with the median prices of the feeds that quoted them."""
    return backfill.backfill_gaps(all_basket_bars(Inputs(spark, tables_dir)))
