"""Headerless CSV bar files, read as text so that no malformed line stops a load.

A line is date, time, open, high, low and close, separated by commas; quotes
have no meaning and later fields are ignored.  Lines parsed here have the
layout of raw bar lines and go through the same validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstrength.session import cut_lineage

PRICE_TEXT = r"^[0-9]+(\.[0-9]+)?\z"


def _price(text: Column) -> Column:
    return F.when(text.rlike(PRICE_TEXT), text.try_cast("double"))


def parse_bar_text(lines: DataFrame) -> DataFrame:
    """Raw bar lines from ``lines(feed_id, file_name, line_no, line, received_at)``."""
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ",")
    return lines.withColumn("_fields", fields).select(
        "feed_id", "file_name", "line_no",
        F.get("_fields", F.lit(0)).alias("bar_date"), F.get("_fields", F.lit(1)).alias("bar_time"),
        *[_price(F.get("_fields", F.lit(i))).alias(c) for i, c in enumerate(["open", "high", "low", "close"], 2)],
        F.lit(None).cast("long").alias("tick_volume"), "received_at")


def read_bar_files(spark: SparkSession, path: str, feed_id: int) -> DataFrame:
    """The text lines of one feed's folder of bar files, numbered within each file.

    A line arrived when its file was last changed.  Large files are read in
    blocks: a line's number is its place in its block after all earlier blocks.
    """
    block = ["file_name", "_block"]
    lines = cut_lineage(spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")), "bar_text")
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy(*block).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    return lines.join(blocks, block).select(
        F.lit(feed_id).cast("long").alias("feed_id"), "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line", "received_at")
