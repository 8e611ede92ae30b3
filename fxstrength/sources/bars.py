"""Raw bar lines: validation, quarantine and deduplication.

A raw line keeps the fields of the vendor CSV (date, time, open, high, low,
close, tick volume, trailing extras) plus the feed, file name, line number and
arrival time.  The pair is only in the file name.  A line is *valid* when its
pair and time can be read and its high, low and close are positive with
``low <= close <= high``; anything else goes to the quarantine with the first
failing reason instead of aborting the load.  Valid lines are reduced to one
bar per (feed, pair, minute): the latest arrival wins, then the larger line
number, so vendor corrections appended later replace the first version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxstrength.functions.columns import bar_timestamp, pair_from_file_name

# Field layout of a bar line as landed (fields 0-5 of the vendor CSV kept as
# read, plus where and when the line arrived).
RAW_BAR_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("bar_date", T.StringType()),
    T.StructField("bar_time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("tick_volume", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("extra", T.StringType()),
])

CLEAN_COLUMNS = [
    "feed_id", "pair", "ts", "open", "high", "low", "close",
    "tick_volume", "received_at", "line_no",
]
QUARANTINE_COLUMNS = [
    "feed_id", "file_name", "line_no", "bar_date", "bar_time",
    "high", "low", "close", "received_at", "reason",
]


def rejection_reason(pair: Column, ts: Column) -> Column:
    """The first failing check of a line, or null for a valid line."""
    h, lo, c = F.col("high"), F.col("low"), F.col("close")
    return (
        F.when(pair.isNull(), F.lit("bad_pair"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(h.isNull() | lo.isNull() | c.isNull(), F.lit("missing_price"))
        .when((h <= 0) | (lo <= 0) | (c <= 0), F.lit("non_positive"))
        .when(~((lo <= c) & (c <= h)), F.lit("bad_range"))
    )


def parse_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with ``pair``, ``ts`` and ``reason`` (null when valid) added.

    Only the columns later steps use are kept, so the long ``extra`` field is
    pruned at the scan.  Pair and time come from a generator, as Spark would work
    out plain expressions again for each check that uses them.
    """
    pair = pair_from_file_name(F.col("file_name"))
    ts = bar_timestamp(F.col("bar_date"), F.col("bar_time"))
    return raw.select(
        "feed_id", "file_name", "line_no", "bar_date", "bar_time",
        "open", "high", "low", "close", "tick_volume", "received_at",
        F.inline(F.array(F.struct(pair.alias("pair"), ts.alias("ts")))),
    ).withColumn("reason", rejection_reason(F.col("pair"), F.col("ts")))


def valid_lines(raw: DataFrame) -> DataFrame:
    """Every valid line (repeats included) with its pair and timestamp."""
    return parse_lines(raw).where(F.col("reason").isNull()).drop("reason")


def quarantine(raw: DataFrame) -> DataFrame:
    """Every invalid line, repeats included, with the first failing reason."""
    return parse_lines(raw).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def latest_version(valid: DataFrame, keep_file_name: bool = False, several_files: bool = False,
                   keys: Sequence[str] = ("feed_id",), keep_day: bool = False) -> DataFrame:
    """One bar per (feed, pair, minute): latest arrival, then larger line number.

    Few minutes come twice, so the lines themselves are shuffled, each pair's day
    together, and the versions are compared in the same stage.  With ``keep_day`` the
    bars keep their ``day``, so that work on a pair's day needs no further shuffle.
    Lines equal in arrival time and line number are copies of one line, unless
    ``several_files`` may hold a pair's minute; then the greatest file name wins.
    """
    fields = ["open", "high", "low", "close", "tick_volume", "received_at", "line_no"]
    if keep_file_name:
        fields.append("file_name")
    lines = valid.withColumn("day", F.to_date("ts")).repartition("feed_id", "pair", "day")
    series = [*keys, "pair", "day"]
    if keep_file_name or several_files:
        # Hash aggregates hold no texts, so these lines are sorted, and the last of each minute stays.
        order = Window.partitionBy(*series).orderBy("ts", "received_at", "line_no", *(["file_name"] if several_files else []))
        latest = lines.withColumn("_next", F.lead("ts").over(order)).where("_next IS NULL OR _next > ts")
    else:
        # The newest line of each arrival time, then the newest arrival: plain numbers to compare and to hold.
        newest = lambda rows, by, *group: rows.groupBy(*series, "ts", *group).agg(
            *[F.max_by(c, by).alias(c) for c in fields if c not in group])
        latest = newest(newest(lines, "line_no", "received_at"), "received_at")
    return latest.select(*keys, "pair", "ts", *fields, *(["day"] if keep_day else []))


def clean_with_source(valid: DataFrame) -> DataFrame:
    """Clean bars with the file name of the kept line, for lineage reports."""
    return latest_version(valid, keep_file_name=True).select(
        "feed_id", "pair", "ts", "file_name", "line_no", "received_at")


def clean_bars(raw: DataFrame) -> DataFrame:
    """The validated, deduplicated bar table keyed by feed, pair and minute."""
    return latest_version(valid_lines(raw)).select(*CLEAN_COLUMNS)


def clean_days(raw: DataFrame) -> DataFrame:
    """``clean_bars`` with the ``day`` of each bar; all bars of a pair's day lie in one partition."""
    return latest_version(valid_lines(raw), keep_day=True).select(*CLEAN_COLUMNS, "day")


def write_bar_tables(clean: DataFrame, rejected: DataFrame, clean_path: str,
                     quarantine_path: str) -> None:
    """Write the clean table partitioned by feed and pair, and the quarantine.

    Both writes overwrite, so running the load again on the same input leaves
    the same tables.
    """
    # Clean bars lie with their pair's day, so a hot pair or feed is written by
    # many tasks, not one.
    (clean.sortWithinPartitions("feed_id", "pair", "ts")
     .write.mode("overwrite").partitionBy("feed_id", "pair").parquet(clean_path))
    rejected.write.mode("overwrite").partitionBy("feed_id").parquet(quarantine_path)


CLEAN_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("tick_volume", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("pair", T.StringType()),
])


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean table written by ``write_bar_tables`` with its exact types."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)
