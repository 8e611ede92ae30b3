"""CSV and text files exchanged between the signal and labelling programs.

* Signal files: headerless CSV, one folder per feed and side, ten fields per
  line: time ``yyyy-MM-dd HH:mm:ss``, the EUR, CAD, GBP, JPY, NZD, CHF and AUD
  strengths, the basket and the minutes since the previous breach.
* Signal text: the same ten fields as ``[a,b,...]`` lines.
* Panel CSV: the aligned panel with a header, one folder per feed.
* Training CSV: features and labels with a header, one folder per feed and side.

Folders are written with ``partitionBy`` so the feed and side live in the
path, and read back with fixed schemas (nothing is inferred).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxstrength.functions.columns import bar_key, minute_of_hour, signal_time_text
from fxstrength.operators.panel import CLOSES

SIGNAL_FIELDS = ["eur", "cad", "gbp", "jpy", "nzd", "chf", "aud", "basket", "gap_minutes"]

# The ten fields of a signal line, then the folder (partition) columns.
SIGNAL_FILE_SCHEMA = T.StructType(
    [T.StructField("time", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in SIGNAL_FIELDS]
    + [T.StructField("feed_id", T.LongType()), T.StructField("side", T.StringType())]
)

# Panel CSV column order: time, minute, then the closes in this order.
PANEL_FILE_CLOSES = ["cad", "eur", "gbp", "jpy", "nzd", "chf", "aud"]
PANEL_FILE_SCHEMA = T.StructType(
    [T.StructField("time", T.StringType()), T.StructField("minute", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in PANEL_FILE_CLOSES]
    + [T.StructField("feed_id", T.LongType())]
)

# Header of the training tables: nine features, then seven labels.
TRAINING_HEADER = [
    "EUR", "GBP", "JPY", "AUD", "CHF", "NZD", "CAD", "Time_day", "Time_diff",
    "res_EUR", "res_GBP", "res_JPY", "res_AUD", "res_CHF", "res_NZD", "res_CAD",
]


def _parse_time(text: Column) -> Column:
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def write_signal_files(signals: DataFrame, path: str) -> None:
    """Headerless ten-field CSV, one folder per feed and side."""
    (signals.select(signal_time_text(F.col("ts")).alias("time"), *SIGNAL_FIELDS, "feed_id", "side")
     .write.mode("overwrite").partitionBy("feed_id", "side").csv(path, header=False))


def read_signal_files(spark: SparkSession, path: str) -> DataFrame:
    """Signals read back with the fixed ten-field schema; feed and side from the folder."""
    raw = spark.read.schema(SIGNAL_FILE_SCHEMA).csv(path, header=False, mode="FAILFAST")
    return raw.select("feed_id", "side", _parse_time(F.col("time")).alias("ts"), *SIGNAL_FIELDS)


def signal_roundtrip_rows(read_back: DataFrame) -> DataFrame:
    """What the labelling program keeps of a signal line (the basket is ignored)."""
    return read_back.select(
        "feed_id", "side", "ts", bar_key(F.col("ts")).alias("bar_key"),
        *[c for c in SIGNAL_FIELDS if c != "basket"],
    )


def signal_text_line(signals: DataFrame) -> Column:
    """``[time,eur,cad,gbp,jpy,nzd,chf,aud,basket,gap]`` with doubles as exact text."""
    fields = [signal_time_text(F.col("ts"))] + [F.col(c).cast("string") for c in SIGNAL_FIELDS]
    return F.concat(F.lit("["), F.concat_ws(",", *fields), F.lit("]"))


def write_signal_text(signals: DataFrame, path: str) -> None:
    """One text folder per feed and side; each side's lines go only to its own folder."""
    (signals.select(signal_text_line(signals).alias("value"), "feed_id", "side")
     .write.mode("overwrite").partitionBy("feed_id", "side").text(path))


def read_signal_text(spark: SparkSession, path: str) -> DataFrame:
    """Signal text lines read back; feed and side come from each file's folder names.

    Read without partition inference so that a run with no signals (no
    feed or side folders at all) reads back as an empty table.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    file_path = F.col("_metadata.file_path")
    return lines.select(
        F.regexp_extract(file_path, r"feed_id=(-?[0-9]+)", 1).cast("long").alias("feed_id"),
        F.regexp_extract(file_path, r"side=([a-z]+)", 1).alias("side"),
        _parse_time(F.regexp_extract("value", r"^\[([^,]*),", 1)).alias("ts"),
        F.col("value").alias("line"),
    )


def write_panel_csv(aligned: DataFrame, path: str) -> None:
    """The aligned panel as CSV with a header, one folder per feed, in time order."""
    (aligned.select(signal_time_text(F.col("ts")).alias("time"), "minute", *PANEL_FILE_CLOSES, "feed_id")
     .repartitionByRange("feed_id", "time")
     .sortWithinPartitions("feed_id", "time")
     .write.mode("overwrite").partitionBy("feed_id").csv(path, header=True))


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.schema(PANEL_FILE_SCHEMA).csv(path, header=True, mode="FAILFAST")
    return raw.select("feed_id", _parse_time(F.col("time")).alias("ts"), "minute", *PANEL_FILE_CLOSES)


def write_repaired_panel_csv(panel: DataFrame, path: str) -> None:
    """The repaired panel as CSV with a header, one folder per feed.

    Rows are written in time order, observed before synthetic at equal times.
    """
    (panel.select(signal_time_text(F.col("ts")).alias("time"),
                  minute_of_hour(F.col("ts")).alias("minute"), "synthetic", *CLOSES,
                  "feed_id", "ts", "source_ts")
     .repartitionByRange("feed_id", "ts")
     .sortWithinPartitions("feed_id", "ts", "synthetic", "source_ts")
     .drop("ts", "source_ts")
     .write.mode("overwrite").partitionBy("feed_id").csv(path, header=True))


def training_file_columns() -> list[Column]:
    columns = ["eur", "gbp", "jpy", "aud", "chf", "nzd", "cad", "time_day", "time_diff",
               "res_eur", "res_gbp", "res_jpy", "res_aud", "res_chf", "res_nzd", "res_cad"]
    return [F.col(c).alias(h) for c, h in zip(columns, TRAINING_HEADER)]


def write_training_csv(training: DataFrame, path: str) -> None:
    """Features and labels with the training header, one folder per feed and side."""
    (training.select(*training_file_columns(), "feed_id", "side")
     .write.mode("overwrite").partitionBy("feed_id", "side").csv(path, header=True))
