"""Delivered minutes per clock hour, kept while bar lines arrive.

An hour is open until the allowance after its end has passed, by the arrival times
seen so far; then it is closed and its counts stand.  Lines that come later are
counted as too late.  An hour's state is one row: the minutes seen on time are bits
of one number, so lines can be read in any order and batches, and no line has to be
kept.  Rows are stored by feed and day, and a batch rewrites only the days it has
lines for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrength.functions.columns import hour_start
from fxstrength.streaming.versions import DAY, DayVersions

ALLOWANCE_HOURS = 2
HOUR = ["feed_id", "pair", "window_start"]
SCHEMA = ("feed_id long, day date, pair string, window_start timestamp_ntz, minutes long, too_late long, "
          "first_received timestamp_ntz, last_received timestamp_ntz, last_seen timestamp_ntz")


def _deadline(allowance_hours: int):
    return F.timestamp_add("HOUR", F.lit(1 + allowance_hours), F.col("window_start"))


class HourState:
    def __init__(self, spark: SparkSession, root: str, allowance_hours: int = ALLOWANCE_HOURS):
        self.allowance_hours = allowance_hours
        self.store = DayVersions(spark, root, {"hours": SCHEMA})

    def apply(self, valid: DataFrame, batch: str) -> None:
        """Count a batch's valid lines; a batch that was applied before changes nothing."""
        if batch in self.store.applied():
            return
        self.store.begin(batch)
        placed = valid.withColumn("window_start", hour_start(F.col("ts"))).withColumn("day", F.to_date("ts"))
        on_time = F.col("received_at") <= _deadline(self.allowance_hours)
        received = F.when(on_time, F.col("received_at"))
        arrived = placed.groupBy(*HOUR, "day").agg(
            F.coalesce(F.bit_or(F.when(on_time, F.expr("shiftleft(1L, minute(ts))"))), F.lit(0)).alias("minutes"),
            F.count(F.when(~on_time, 1)).alias("too_late"),
            F.min(received).alias("first_received"), F.max(received).alias("last_received"), F.max("received_at").alias("last_seen"))
        days = arrived.select(*DAY).distinct()
        both = self.store.read("hours").join(days, DAY, "left_semi").unionByName(arrived)
        self.store.replace("hours", both.groupBy(*HOUR, "day").agg(
            F.bit_or("minutes").alias("minutes"), F.sum("too_late").alias("too_late"), F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"), F.max("last_seen").alias("last_seen")), days)
        self.store.commit()

    def counts(self) -> DataFrame:
        """One row per hour with a valid line; ``closed`` once no line can be on time any more."""
        hours = self.store.read("hours")
        now = hours.agg(F.max("last_seen").alias("_now"))
        return hours.join(F.broadcast(now)).select(
            *HOUR, F.bit_count("minutes").cast("long").alias("bars"), "too_late", "first_received", "last_received",
            (F.col("_now") > _deadline(self.allowance_hours)).alias("closed"))
