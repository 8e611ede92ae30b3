"""Bar lines in daily batches by the time they arrived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.session import scratch_dir


def arrival_days(raw: DataFrame) -> dict[str, str]:
    """Each calendar day of arrival, in order, with a digest of the lines that came on it."""
    line = F.xxhash64("feed_id", "file_name", "line_no", "received_at", "close")
    found = raw.groupBy(F.to_date("received_at").cast("string").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum(line.cast("decimal(38,0)")).alias("sum"))
    return {r["day"]: f"{r['day']} {r['n']} {r['sum']}" for r in found.orderBy("day").collect()}


def grouped_batches(raw: DataFrame, days: list[str], together: int) -> Iterator[tuple[list[str], DataFrame]]:
    """Up to ``together`` of ``days`` at a time, in order, with their lines; if that takes several groups, the lines are written by day first."""
    if not days:
        return
    if len(days) <= together:
        yield days, raw.where(F.to_date("received_at").isin([dt.date.fromisoformat(day) for day in days]))
        return
    path = scratch_dir(raw.sparkSession, "arrivals")
    arrived = F.to_date("received_at").cast("string")
    (raw.where(arrived.isin(days)).withColumn("arrived_on", arrived).repartition("arrived_on", "feed_id", "file_name")
     .write.partitionBy("arrived_on").parquet(path))
    for start in range(0, len(days), together):
        group = days[start:start + together]
        yield group, raw.sparkSession.read.schema(raw.schema).parquet(*[f"{path}/arrived_on={day}" for day in group])
