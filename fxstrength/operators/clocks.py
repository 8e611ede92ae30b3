"""Clock shifts between feeds, found by comparing their prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrength.functions.columns import whole_minutes
from fxstrength.sources.parameters import Instrument

STEP, FURTHEST = 30, 720


def _median_without(own: Column) -> Column:
    """Median of a minute's closes when ``own``, if not null, is taken out of them.

    ``middle`` holds the sorted closes from place (n - 2) div 2 on.  Taking one out moves
    those from its place on one place down.
    """
    at = lambda i: F.get("middle", F.lit(i))
    left = lambda i: F.when(at(i) < own, at(i)).otherwise(at(i + 1))
    even = F.col("n") % 2 == 0
    whole = F.when(F.col("n") == 1, at(0)).when(even, (at(0) + at(1)) / 2).otherwise(at(1))
    return F.when(own.isNull(), whole).when(F.col("n") > 1, F.when(even, left(0)).otherwise((left(0) + left(1)) / 2))


def shifted_gaps(bars: DataFrame, basket: dict[str, Instrument]) -> DataFrame:
    """Per feed and shift: comparisons with the other feeds' median close that much later, and their mean gap in pips.

    A bar only meets minutes that lie whole half hours away.  So the minutes are grouped by
    pair, minute of the half hour and half day, with those of the half days around: at most
    72 a group.  All shifts take one join of a feed's groups with the groups of all feeds.
    """
    pips = F.create_map(*[F.lit(x) for i in basket.values() for x in (i.pair, float(i.pip))])
    minute = whole_minutes(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts")).cast("long")
    half = F.floor(F.col("minute") / FURTHEST)
    group = ["pair", "_part", "_half"]
    timed = bars.select("feed_id", "pair", "close", minute.alias("minute"), (minute % STEP).alias("_part"))
    near = F.explode(F.sequence(half - 1, half + 1)).alias("_half")
    own = (timed.select("*", near).groupBy("feed_id", *group)
           .agg(F.map_from_entries(F.collect_list(F.struct("minute", "close"))).alias("_own")))
    medians = (timed.groupBy("pair", "_part", "minute").agg(F.sort_array(F.collect_list("close")).alias("_all"), F.count(F.lit(1)).alias("n"))
               .select("pair", "_part", near, F.col("minute").alias("then"), "n",
                       F.slice("_all", F.greatest(F.lit(1), F.floor(F.col("n") / 2)).cast("int"), 3).alias("middle")))
    # The median is the same for all bars of a group, so it is worked out before they are listed.
    met = (own.join(medians, group)
           .select("feed_id", "_half", "then", "_own", _median_without(F.col("_own")[F.col("then")]).alias("_median"), pips[F.col("pair")].alias("_pip"))
           .where("_median IS NOT NULL").select("feed_id", "_half", "then", "_median", "_pip", F.explode("_own").alias("minute", "close"))
           .where((half == F.col("_half")) & (F.abs(F.col("then") - F.col("minute")) <= FURTHEST)))
    gap = F.abs(F.col("close") - F.col("_median")) / F.col("_pip")
    return (met.groupBy("feed_id", (F.col("then") - F.col("minute")).cast("int").alias("shift_minutes"))
            .agg(F.count(gap).alias("compared"), F.avg(gap).alias("gap_pips")).where("compared > 0"))


def best_shifts(gaps: DataFrame) -> DataFrame:
    """The shift at which each feed is nearest to the others, among those compared at least half as often as any."""
    found = gaps.groupBy("feed_id").agg(
        F.max("compared").alias("_most"), F.max(F.when(F.col("shift_minutes") == 0, F.col("gap_pips"))).alias("gap_unshifted"),
        F.collect_list(F.struct("gap_pips", F.abs("shift_minutes").alias("far"), "shift_minutes", "compared")).alias("_shifts"))
    best = F.array_min(F.filter("_shifts", lambda s: 2 * s["compared"] >= F.col("_most")))
    return found.withColumn("_best", best).select("feed_id", "_best.shift_minutes", "_best.compared", "_best.gap_pips", "gap_unshifted")
