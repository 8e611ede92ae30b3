"""Keeping the clean bar table current as bar lines arrive.

The table is stored as *segments*: each applied batch writes, into its own
partition, the latest version of every (feed, pair, minute) it delivered,
and its invalid lines into a quarantine partition.  The clean table is the
latest version per key over all segments (latest arrival, then larger line
number), which is what merging each batch into a keyed table yields, in any
batch order.  Writing a batch's partition replaces it, so replaying a batch
or re-running a micro-batch after a restart changes nothing.

``apply_bar_batches`` applies the batches (calendar days of arrival) that wait, in
one pass, and records them, so a stopped run applies them again.
``stream_bar_lines`` does the same from a Structured Streaming source with a
checkpoint, one segment per micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxstrength.functions.columns import hour_start
from fxstrength.session import SharedFiles, path_exists
from fxstrength.sources import bars as bar_source

SEGMENTS = "segments"
QUARANTINE = "quarantine"


def _write_segment(batch: DataFrame, table_dir: str, segment: str | Column) -> None:
    """Write the lines' versions and rejected lines into partition ``segment``, which may differ from line to line."""
    named = F.lit(segment) if isinstance(segment, str) else segment
    parsed = bar_source.parse_lines(batch).withColumn("segment", named)
    valid = parsed.where(F.col("reason").isNull()).drop("reason")
    versions = bar_source.latest_version(valid, keep_file_name=True, keys=("segment", "feed_id"))
    rejected = parsed.where(F.col("reason").isNotNull()).select(*bar_source.QUARANTINE_COLUMNS, "segment")
    # Dynamic partition overwrite: only these segments' partitions are replaced.
    versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("segment").parquet(os.path.join(table_dir, SEGMENTS))
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("segment").parquet(os.path.join(table_dir, QUARANTINE))


def _segment_schema() -> T.StructType:
    fields = list(bar_source.CLEAN_SCHEMA.fields)
    return T.StructType(fields + [T.StructField("file_name", T.StringType()),
                                  T.StructField("segment", T.StringType())])


def merged_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean table: latest version per (feed, pair, minute) over all segments.

    A segment holds each minute once, so a single one is the table as it is.
    """
    segments = spark.read.schema(_segment_schema()).parquet(os.path.join(table_dir, SEGMENTS))
    if len(SharedFiles(spark).parts(os.path.join(table_dir, SEGMENTS, "segment=*"))) == 1:
        return segments.select(*bar_source.CLEAN_COLUMNS)
    return bar_source.latest_version(segments).select(*bar_source.CLEAN_COLUMNS)


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("feed_id", T.LongType()), T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()), T.StructField("bar_date", T.StringType()),
        T.StructField("bar_time", T.StringType()), T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()), T.StructField("reason", T.StringType()),
        T.StructField("segment", T.StringType()),
    ])
    return spark.read.schema(schema).parquet(os.path.join(table_dir, QUARANTINE)).select(
        *bar_source.QUARANTINE_COLUMNS)


def applied_batches(spark: SparkSession, table_dir: str) -> set[str]:
    """Batches already applied, from the table's own record (a small Parquet table)."""
    path = os.path.join(table_dir, "_applied")
    if not path_exists(spark, path):
        return set()
    return {r["day"] for r in spark.read.schema("day string").parquet(path).collect()}


def _mark_applied(spark: SparkSession, table_dir: str, batches: list[str]) -> None:
    spark.createDataFrame([(batch,) for batch in batches], "day string").coalesce(1).write.mode("append").parquet(os.path.join(table_dir, "_applied"))


def apply_bar_batches(raw: DataFrame, table_dir: str, batches: dict[str, str]) -> None:
    """Apply the lines of each arrival day in ``batches``, a name for each, skipping those already applied.

    All waiting days are written in one pass, each into a segment of its own.  A day
    applied twice leaves the table unchanged.
    """
    done = applied_batches(raw.sparkSession, table_dir)
    waiting = [day for day, batch in batches.items() if batch not in done]
    if waiting:
        arrived = F.to_date("received_at").cast("string")
        _write_segment(raw.where(arrived.isin(waiting)), table_dir, F.concat(F.lit("day="), arrived))
        _mark_applied(raw.sparkSession, table_dir, [batches[day] for day in waiting])


def bar_stream(spark: SparkSession, source_dir: str, file_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bar lines as a stream; what ``file_glob`` matches may be files or folders of part files."""
    reader = spark.readStream.schema(bar_source.RAW_BAR_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream from a plain path must be a folder; from a pattern it may be a file too.
    return reader.parquet(os.path.join(source_dir, f"{file_glob[:-1]}[{file_glob[-1]}]"))


def run_stream(spark: SparkSession, source_dir: str, file_glob: str, checkpoint_dir: str, apply,
               max_files_per_trigger: int | None = None) -> None:
    """Read bar files as a stream until all present files are read, calling ``apply`` per micro-batch.

    ``apply(batch, epoch_id)`` must be idempotent per epoch: after a failure
    the last micro-batch is re-run with the same id.
    """
    query = (bar_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_bar_lines(spark: SparkSession, source_dir: str, file_glob: str, table_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest bar files from ``source_dir`` as a stream until all present files are read.

    Progress lives in ``checkpoint_dir``: a restart resumes after the last
    committed micro-batch, and a micro-batch that is re-run after a failure
    rewrites its own segment, so no line is lost or applied twice.
    """
    run_stream(spark, source_dir, file_glob, checkpoint_dir,
               lambda batch, epoch_id: _write_segment(batch, table_dir, f"batch={epoch_id:012d}"), max_files_per_trigger)


def hourly_bar_counts(valid: DataFrame, allowance_hours: int = 2) -> DataFrame:
    """Delivered minutes per feed, pair and clock hour, with late lines counted apart.

    A valid line is on time when it arrived no later than the end of its hour
    plus the allowance.  The result depends only on the lines, not on how they
    were batched.
    """
    window_start = hour_start(F.col("ts"))
    deadline = F.timestamp_add("HOUR", F.lit(1 + allowance_hours), window_start)
    flagged = valid.select("feed_id", "pair", "ts", "received_at", window_start.alias("window_start"),
                           (F.col("received_at") <= deadline).alias("_on_time"))
    return flagged.groupBy("feed_id", "pair", "window_start").agg(
        F.count_distinct(F.when(F.col("_on_time"), F.col("ts"))).cast("long").alias("bars"),
        F.count(F.when(~F.col("_on_time"), F.lit(1))).cast("long").alias("too_late"),
        F.min(F.when(F.col("_on_time"), F.col("received_at"))).alias("first_received"),
        F.max(F.when(F.col("_on_time"), F.col("received_at"))).alias("last_received"))
