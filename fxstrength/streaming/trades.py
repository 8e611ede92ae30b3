"""Trades followed while bars arrive: opened per signal and pair, closed by a later bar.

``trades`` keeps every trade with its barriers and the bar that ends it, the
skipped ones included, by feed and day of the signal.  Batches that wait are worked
on together, and each leaves its own version of the trades:

1. Trades from before the first changed day keep their price, and their exit if they
   had ended by then.  All others are priced and look for their exit in the bars
   from that day on.
2. Most bars are *prompt*: they come no later than any bar after them, and stay as
   they are.  One search finds each trade's first exit among these.  Until that bar
   arrives, no later bar is known either, so only bars that came late or were
   corrected can end the trade before it.  These are few and are looked up by day.
3. Each batch takes the first of the exits that stand when it has been applied, and
   per feed, pair and side the trades are admitted in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstrength.operators import outcomes as outcome_ops
from fxstrength.session import cut_lineage
from fxstrength.streaming.incremental import BAR, SERIES, SIGNAL, SignalState, stands
from fxstrength.streaming.versions import VERSION

TRADE = [*SIGNAL, "pair"]
PRICED = ["feed_id", "entry"]
PRICE = ["dir", "entry", "lower", "upper"]
TOUCH = ["touch_ts", "hit_lower", "hit_upper"]
SCHEMA = ("feed_id long, day date, side string, ts timestamp_ntz, pair string, dir int, entry double, lower double, upper double, "
          "touch_ts timestamp_ntz, hit_lower boolean, hit_upper boolean, admitted boolean, exit_ts timestamp_ntz, status string, label int")
OUTCOME = ["feed_id", "side", "ts", "pair", "entry", "exit_ts", "status", "label"]


class TradeState(SignalState):
    """Signals of one preset and the trades opened on them."""

    def __init__(self, spark, root, basket, preset):
        super().__init__(spark, root, basket, preset, {"trades": SCHEMA})

    def after_signals(self, changed_bars: DataFrame, series: DataFrame, signals: DataFrame) -> None:
        since = cut_lineage(changed_bars.groupBy("feed_id").agg(F.min("day").alias("_since")), "changed-since")
        bars = cut_lineage(self._bars_since(since), "recent-bars")
        trades = cut_lineage(self._priced(signals, bars, since), "priced-trades")
        exits = self._exits(trades.where("entry IS NOT NULL AND _ended IS NULL"), bars, since)
        # The first exit that stands; structs compare by time first.
        first = F.array_min(F.filter("_exits", lambda e: (e["_from"] <= F.col(VERSION)) & (F.col(VERSION) < e["_until"])))
        found = trades.join(exits, [*TRADE, "entry"], "left").withColumn("_exit", first)
        touched = cut_lineage(found.select(*SERIES, "side", "ts", "pair", *PRICE, *[
            F.coalesce(f"_ended.{c}", f"_exit.{c}", *([] if c == "touch_ts" else [F.lit(False)])).alias(c) for c in TOUCH]), "touched-trades")
        exit_bars = touched.where("entry IS NOT NULL").select(*SERIES, "side", "ts", "pair", F.col("touch_ts").alias("exit_ts"), "hit_lower", "hit_upper")
        admitted = cut_lineage(outcome_ops.admit(exit_bars, SERIES), "admitted")
        trade = [*SERIES, "side", "ts", "pair"]
        labelled = outcome_ops.outcomes(touched, exit_bars, admitted, SERIES).select(*trade, "exit_ts", "status", "label")
        self.replace_differing("trades", touched.join(labelled, trade).join(admitted, trade, "left").withColumn("day", F.to_date("ts")), series)

    def _bars_since(self, since: DataFrame) -> DataFrame:
        """Every version of the bars from each feed's first changed day on, with the versions it stands in."""
        bars = self.store.history("bars").join(since, "feed_id").where("day >= _since")
        # What was stored before stands from the first batch on.
        # All windows and the join below work within a pair's day, so the bars are shuffled once.
        bars = (bars.select(*BAR, "high", "low", "close", F.greatest(VERSION, F.lit(self.store.open[0]["number"])).alias("_from"), VERSION)
                .repartition("feed_id", "pair", "day"))
        next_version = F.lead("_from").over(Window.partitionBy(*BAR).orderBy(VERSION))
        bars = bars.withColumn("_until", next_version).where("_until IS NULL OR _until > _from").drop(VERSION)
        # The earliest version that brings this bar or a later one of the day, or a bar of a later day.
        onward = Window.partitionBy("feed_id", "day", "pair").orderBy(F.desc("ts"))
        days = bars.groupBy("feed_id", "pair", "day").agg(F.min("_from").alias("_first"))
        later = Window.partitionBy("feed_id", "pair").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
        days = days.select("feed_id", "pair", "day", F.min("_first").over(later).alias("_later"))
        earliest = F.least(F.min("_from").over(onward), "_later")
        return bars.join(days, ["feed_id", "pair", "day"]).withColumn("prompt", F.col("_until").isNull() & (F.col("_from") <= earliest)).drop("_later")

    def _priced(self, signals: DataFrame, bars: DataFrame, since: DataFrame) -> DataFrame:
        """Every signal on every pair with its price in each version, and its exit if it had ended before the recent bars."""
        dated = signals.select(*SERIES, "side", "ts").join(since, "feed_id").withColumn("_old", F.to_date("ts") < F.col("_since"))
        minutes = dated.where("NOT _old").select(*SERIES, "ts").distinct()
        closes = bars.join(minutes, ["feed_id", "ts"]).where(stands()).select(*SERIES, "pair", "ts", "close")
        new = outcome_ops.trade_entries(dated.where("NOT _old"), closes, self.basket, SERIES)
        known = self.store.read("trades").join(since, "feed_id")
        ended = F.when(F.to_date("touch_ts") < F.col("_since"), F.struct(*TOUCH)).alias("_ended")
        old = dated.where("_old").select(*SERIES, "side", "ts").join(known.select(*TRADE, *PRICE, ended), SIGNAL)
        return new.select(*SERIES, "side", "ts", "pair", *PRICE).unionByName(old, allowMissingColumns=True)

    def _exits(self, trades: DataFrame, bars: DataFrame, since: DataFrame) -> DataFrame:
        """The bars that may end each trade at its price, with the versions they stand in."""
        key = [*TRADE, "entry"]
        asked = cut_lineage(trades.select(*key, "lower", "upper").distinct(), "asked-trades")
        prompt = bars.where("prompt")
        touched = cut_lineage(outcome_ops.first_touch(asked, prompt, PRICED), "prompt-exits")
        arrived = prompt.select("feed_id", "pair", F.col("ts").alias("exit_ts"), "_from")
        never = F.lit(2 ** 31 - 1)
        exit_bar = lambda until: F.struct(F.col("exit_ts").alias("touch_ts"), "hit_lower", "hit_upper", "_from", until.alias("_until")).alias("_exit")
        final = touched.where("exit_ts IS NOT NULL").join(arrived, ["feed_id", "pair", "exit_ts"]).select(*key, exit_bar(never))

        others = bars.where("NOT prompt").select("feed_id", "pair", "day", F.col("ts").alias("exit_ts"), "high", "low", "_from", "_until")
        last = others.groupBy("feed_id").agg(F.max("day").alias("_last"))
        begin, end = F.greatest(F.to_date("ts"), "_since"), F.least(F.to_date("_final"), "_last")
        open_days = (asked.join(touched.select(*key, F.col("exit_ts").alias("_final")), key).join(since, "feed_id").join(last, "feed_id")
                     .where(begin <= end).withColumn("day", F.explode(F.sequence(begin, end))))
        early = (open_days.join(others, ["feed_id", "pair", "day"])
                 .where("exit_ts > ts AND (_final IS NULL OR exit_ts < _final) AND (low < lower OR high > upper)")
                 .withColumns({"hit_lower": F.expr("low < lower"), "hit_upper": F.expr("high > upper")})
                 .select(*key, exit_bar(F.coalesce("_until", never))))
        return final.unionByName(early).groupBy(*key).agg(F.collect_list("_exit").alias("_exits"))

    def outcomes(self) -> DataFrame:
        """Status and label of every signal on every pair, as far as bars have arrived."""
        return self.store.read("trades").select(*OUTCOME)
