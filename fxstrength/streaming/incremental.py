"""Keeping the panel, strengths and signals current as bars arrive.

Tables, each kept by feed and day (see ``versions``):

* ``bars``: the basket pairs' clean bars; a batch adds only those that it brings or corrects,
* ``panel``: aligned rows and fills, with their place in the day,
* ``days``: rows, samples and last aligned row of each day,
* ``strength``: sampled rows with strengths, basket and breach side,
* ``signals``, and ``changes``, the log of added and removed signals.

A batch changes few days, late bars included, and only these are worked on:

1. The days of its bars, and the next day with rows, whose first gap starts at
   the last row of the day before.  These are aligned and repaired anew.
2. Days whose moving averages reach back into those days; the counts in ``days``
   tell which.
3. Signals depend on the breach before, however long ago.  Breaches are few, so
   those of the feeds that changed are compared in one pass.

Many batches that wait are worked on together: every step runs once for all of them,
on each feed as each batch leaves it, and each batch gets its own version of the tables.

Row numbers are not stored.  A row's number is its place in the day plus the rows
of all earlier days, so a late bar renumbers later rows without touching them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstrength.functions.columns import minute_of_hour
from fxstrength.operators import panel as panel_ops
from fxstrength.operators import signals as signal_ops
from fxstrength.operators import strength as strength_ops
from fxstrength.operators.panel import CLOSES, PANEL_ORDER
from fxstrength.operators.signals import SIGNAL_COLUMNS
from fxstrength.session import cut_lineage
from fxstrength.sources.parameters import Instrument, Preset
from fxstrength.streaming.versions import DAY, VERSION, DayVersions

_doubles = lambda names: ", ".join(f"{c} double" for c in names)
STRENGTHS = [f"{c}_strength" for c in CLOSES]
SCHEMAS = {
    "bars": "feed_id long, day date, pair string, ts timestamp_ntz, high double, low double, close double, "
            "received_at timestamp_ntz, line_no long, changed boolean",
    "panel": f"feed_id long, day date, ts timestamp_ntz, synthetic boolean, source_ts timestamp_ntz, {_doubles(CLOSES)}, place long, sample_place long",
    "days": f"feed_id long, day date, n_rows long, n_samples long, last struct<ts: timestamp_ntz, {', '.join(f'{c}: double' for c in CLOSES)}>",
    "strength": f"feed_id long, day date, ts timestamp_ntz, synthetic boolean, source_ts timestamp_ntz, {_doubles(CLOSES)}, basket double, side string",
    "signals": f"feed_id long, day date, side string, ts timestamp_ntz, {_doubles(CLOSES)}, basket double, gap_minutes double",
    "changes": "feed_id long, day date, side string, ts timestamp_ntz, change string, basket double",
}
SIGNAL = ["feed_id", "side", "ts"]
BAR = ["feed_id", "day", "pair", "ts"]
# A feed as one batch leaves it is a series of its own.
SERIES = ["feed_id", VERSION]
SERIES_DAY = [*SERIES, "day"]


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.to_date("ts"))


def stands() -> Column:
    """Whether a row that holds from version ``_from`` until ``_until`` stands in ``_version``."""
    return (F.col("_from") <= F.col(VERSION)) & (F.col("_until").isNull() | (F.col(VERSION) < F.col("_until")))


class SignalState:
    """The stored tables of one preset, updated batch by batch."""

    # Batches worked on together at most.
    together = 256

    def __init__(self, spark: SparkSession, root: str, basket: dict[str, Instrument], preset: Preset, more_schemas: dict[str, str] | None = None):
        self.basket, self.preset = basket, preset
        self.store = DayVersions(spark, root, SCHEMAS | (more_schemas or {}), {"bars": BAR})

    def apply(self, valid: DataFrame, batch: str) -> None:
        """Merge a batch's valid lines; a batch that was applied before changes nothing."""
        if batch not in self.store.applied():
            self.apply_together(valid, [batch], F.lit(0))

    def apply_together(self, valid: DataFrame, batches: list[str], place: Column, arrived_on: list[str] | None = None) -> None:
        """Merge the valid lines of new batches in few passes, leaving the tables as each batch makes them.

        ``place`` gives a line's batch by its place in ``batches``.  Changes of signals
        are logged under the days ``arrived_on``, one per batch, if at all.
        """
        first = self.store.begin(*batches)
        changed_bars = self._merge_bars(valid.withColumn(VERSION, (place + first).cast("int")))
        if not changed_bars.isEmpty():
            day = arrived_on and F.element_at(F.array(*[F.lit(d).cast("date") for d in arrived_on]), F.col(VERSION) - first + 1)
            self._follow(changed_bars, day)
        self.store.commit()

    def _follow(self, changed_bars: DataFrame, arrived_on: Column | None) -> None:
        panel_days = self._repair_panel(cut_lineage(changed_bars.select(*SERIES_DAY).distinct(), "touched-days"))
        series = self._score(panel_days)
        now, then = self._compare_signals(series)
        if arrived_on is not None:
            logged = cut_lineage(self._signal_changes(now, then).withColumn("day", arrived_on), "signal-changes")
            self.store.replace("changes", logged, logged)
        self.after_signals(changed_bars, series, now)

    def after_signals(self, changed_bars: DataFrame, series: DataFrame, signals: DataFrame) -> None:
        """Further tables that follow from the bars just changed and all signals of their feeds."""

    def _merge_bars(self, valid: DataFrame) -> DataFrame:
        """Store the bars that each batch brings or corrects; returns the minutes whose prices changed.

        A feed's day is shuffled together once, with what is stored of it.
        """
        pairs = [i.pair for i in self.basket.values()]
        columns = [*BAR, "high", "low", "close", "received_at", "line_no", VERSION]
        lines = _with_day(valid.where(F.col("pair").isin(pairs))).select(*columns)
        stored = self.store.history("bars")
        if stored is not None:
            lines = cut_lineage(lines, "arrived")
            lines = lines.unionByName(stored.select(*columns).join(lines.select(*DAY).distinct(), DAY, "left_semi"))
        age, prices = F.struct("received_at", "line_no"), F.struct("high", "low", "close")
        order = Window.partitionBy(*BAR).orderBy(VERSION, "received_at", "line_no")
        # The last line of a minute in each batch, and the newest that earlier batches brought.
        last = (lines.repartition(*DAY).withColumn("_next", F.lead(VERSION).over(order))
                .where(F.col("_next").isNull() | (F.col("_next") > F.col(VERSION))))
        before = F.max(F.struct(age.alias("age"), prices.alias("prices"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
        newer = (last.withColumn("_before", before).where(F.col("_before").isNull() | (age > F.col("_before.age")))
                 .withColumn("changed", F.col("_before").isNull() | (prices != F.col("_before.prices"))))
        merged = self.store.add("bars", newer.where(F.col(VERSION) >= self.store.open[0]["number"]))
        return merged.where("changed").select(*SERIES_DAY, "pair", "ts")

    def _repair_panel(self, touched: DataFrame) -> DataFrame:
        """Align and repair the touched days, and the next day after each; returns these days."""
        series = touched.select(*SERIES).distinct()
        aligned = cut_lineage(self._aligned(touched), "aligned")
        # The last aligned row of each day, as stored or as one of these batches leaves it.
        stored = self.store.read_as_of("days", series).select(*SERIES_DAY, "last", F.lit(0).alias("_from"))
        fresh = _with_day(aligned).groupBy(*SERIES_DAY).agg(F.max(F.struct("ts", *CLOSES)).alias("last")).withColumnRenamed(VERSION, "_from")
        known = (stored.where("last IS NOT NULL").unionByName(fresh.join(series, "feed_id").where(F.col("_from") <= F.col(VERSION)))
                 .groupBy(*SERIES_DAY).agg(F.max_by("last", "_from").alias("last")))
        order = Window.partitionBy(*SERIES).orderBy("day")
        line = (known.join(touched.withColumn("_touched", F.lit(True)), SERIES_DAY, "full")
                .withColumn("_again", F.coalesce("_touched", F.lag("_touched").over(order), F.lit(False))))
        line = cut_lineage(line.withColumn("_next_again", F.lead("_again").over(order)), "panel-days")
        days = line.where("_again").select(*SERIES_DAY)
        before = line.where("NOT _again AND _next_again").select(*SERIES, "last.*")
        context = before.select(*SERIES, "ts", minute_of_hour(F.col("ts")).alias("minute"), *CLOSES)
        rows = aligned.unionByName(self._aligned(line.where("_again AND _touched IS NULL").select(*SERIES_DAY))).unionByName(context)
        repaired = _with_day(panel_ops.repaired_panel(cut_lineage(rows, "aligned"), SERIES)).join(days, SERIES_DAY, "left_semi")

        in_day = Window.partitionBy(*SERIES_DAY).orderBy(*PANEL_ORDER)
        sampled = F.minute("ts") % self.preset.timeframe == 0
        samples = F.sum(sampled.cast("long")).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
        placed = self.store.replace("panel", repaired.select(
            "*", (F.row_number().over(in_day) - 1).cast("long").alias("place"), F.when(sampled, samples - 1).alias("sample_place")), days)
        observed = F.when(~F.col("synthetic"), F.struct("ts", *CLOSES))
        self.store.replace("days", placed.groupBy(*SERIES_DAY).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count("sample_place").alias("n_samples"), F.max(observed).alias("last")), days)
        return days

    def _aligned(self, days: DataFrame) -> DataFrame:
        """The aligned rows of ``days``, as each one's version leaves them."""
        bars = self.store.history("bars").join(days.select(*DAY).distinct(), DAY, "left_semi")
        # A batch that changes a minute leaves the other pairs' closes as they were.
        minute = Window.partitionBy(*DAY, "ts").orderBy(VERSION)
        closes = panel_ops.basket_closes(bars, self.basket, [*DAY, VERSION]).select(
            *DAY, "ts", F.col(VERSION).alias("_from"), F.lead(VERSION).over(minute).alias("_until"),
            *[F.last(c, ignorenulls=True).over(minute.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in CLOSES])
        return panel_ops.complete_minutes(closes.join(days, DAY).where(stands()), SERIES)

    def _score(self, panel_days: DataFrame) -> DataFrame:
        """Strengths of the changed days and of those whose averages reach into them; returns the feeds and versions."""
        reach = self.preset.period - 1
        series = cut_lineage(panel_days.select(*SERIES).distinct(), "series")
        order = Window.partitionBy(*SERIES).orderBy("day")
        earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
        # Samples up to the end of each day tell how many lie between two days.
        line = (self.store.read_as_of("days", series).select(*SERIES_DAY, "n_samples")
                .join(panel_days.withColumn("_changed", F.lit(True)), SERIES_DAY, "full").fillna(0, "n_samples")
                .withColumn("_before", F.coalesce(F.sum("n_samples").over(earlier), F.lit(0)))
                .withColumn("_end", F.col("_before") + F.col("n_samples")))
        line = line.withColumn("_score", F.coalesce(
            "_changed", F.col("_before") - F.max(F.when(F.col("_changed"), F.col("_end"))).over(earlier) < reach, F.lit(False)))
        needed = F.col("_score") | (F.min(F.when(F.col("_score"), F.col("_before"))).over(later) - F.col("_end") < reach)
        line = cut_lineage(line.withColumn("_needed", F.coalesce(needed, F.lit(False))), "strength-days")
        days = line.where("_score").select(*SERIES_DAY)
        sampled = (self.store.read_as_of("panel", line.where("_needed").select(*SERIES_DAY)).where("sample_place IS NOT NULL")
                   .select(*SERIES, "ts", "synthetic", "source_ts", *CLOSES))
        scored = _with_day(strength_ops.basket_strength(sampled, self.basket, self.preset.period, SERIES)).join(days, SERIES_DAY, "left_semi")
        self.store.replace("strength", scored.withColumn("side", signal_ops.breach_side(F.col("basket"), self.preset.threshold)), days)
        return series

    def _compare_signals(self, series: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Store the days whose signals differ; returns all signals of the feeds, as each batch leaves and finds them."""
        breaches = cut_lineage(self.store.read_as_of("strength", series).where("side IS NOT NULL"), "breaches")
        now = _with_day(signal_ops.debounce(signal_ops.breach_gaps(breaches, SERIES), self.preset.quiet_minutes))
        return self.replace_differing("signals", now, series)

    def replace_differing(self, name: str, now: DataFrame, series: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Make ``now`` all rows of a table for each of ``series``, writing only days that differ; returns the rows now and before."""
        columns = [*self.store.schemas[name].names, VERSION]
        now = cut_lineage(now.select(*columns), name)
        # What a batch finds is what the feed's batch before it leaves, or what was stored.
        follows = series.withColumn("_from", F.lag(VERSION).over(Window.partitionBy("feed_id").orderBy(VERSION)))
        left = now.withColumnRenamed(VERSION, "_from").join(follows, ["feed_id", "_from"])
        stored = self.store.read_as_of(name, follows.where("_from IS NULL").select(*SERIES))
        then = cut_lineage(left.select(*columns).unionByName(stored.select(*columns)), name)
        both = now.withColumn("_n", F.lit(1)).unionByName(then.withColumn("_n", F.lit(-1)))
        days = cut_lineage(both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0").select(*SERIES_DAY).distinct(), f"{name}-days")
        self.store.replace(name, now.join(days, SERIES_DAY, "left_semi"), days)
        return now, then

    @staticmethod
    def _signal_changes(now: DataFrame, then: DataFrame) -> DataFrame:
        signal = [VERSION, *SIGNAL]
        return (now.join(then, signal, "left_anti").select(*signal, "basket", F.lit("added").alias("change"))
                .unionByName(then.join(now, signal, "left_anti").select(*signal, "basket", F.lit("removed").alias("change"))))

    def signals(self) -> DataFrame:
        return self.store.read("signals").select(*SIGNAL_COLUMNS)

    def change_log(self) -> DataFrame:
        """When each signal appeared and when later bars withdrew it."""
        return self.store.read("changes").select("day", *SIGNAL, "change", "basket")

    def numbered_panel(self) -> DataFrame:
        """Every panel row with its number in the feed, and strengths and sample number where it is a sample."""
        earlier = Window.partitionBy("feed_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        first = self.store.read("days").select(*DAY, *[
            F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in ("n_rows", "n_samples")])
        key = [*DAY, "ts", "synthetic", "source_ts"]
        strength = self.store.read("strength").select(*key, *[F.col(c).alias(f"{c}_strength") for c in CLOSES], "basket")
        return self.store.read("panel").join(first, DAY).join(strength, key, "left").select(
            "feed_id", "ts", "synthetic", *CLOSES, (F.col("_n_rows") + F.col("place")).alias("panel_no"),
            (F.col("_n_samples") + F.col("sample_place")).alias("sample_no"), *STRENGTHS, "basket")
