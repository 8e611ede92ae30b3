"""Running profit and drawdown of finished trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstrength.sources.parameters import Instrument


def trade_results(outcomes: DataFrame, basket: dict[str, Instrument]) -> DataFrame:
    """Trades and pips won or lost per feed and exit minute.

    A trade wins or loses its pair's target; the spread is in its entry price.
    Trades that are open, skipped or without a bar earn nothing and are left out.
    """
    targets = F.create_map(*[F.lit(x) for i in basket.values() for x in (i.pair, float(i.target_pips))])
    pips = targets[F.col("pair")] * F.when(F.col("label") == 1, 1.0).otherwise(-1.0)
    done = outcomes.where(F.col("status").isin("win", "loss", "both"))
    return done.groupBy("feed_id", "exit_ts").agg(F.count(F.lit(1)).alias("trades"), F.sum(pips).alias("pips"))


def equity_curve(results: DataFrame, block: Column | None = None) -> DataFrame:
    """``results`` with the feed's running sum of pips and its distance below the highest so far.

    Both are scans over a feed's whole history, done in blocks of a day: each block
    runs its own sum and peak, a small table carries sums and peaks from block to
    block, and the two are combined.  ``block`` must never decrease with time.
    """
    own = ["feed_id", "_block"]
    inside = Window.partitionBy(*own).orderBy("exit_ts").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("feed_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ran = (results.withColumn("_block", F.to_date("exit_ts") if block is None else block)
           .withColumn("_sum", F.sum("pips").over(inside)).withColumn("_peak", F.max("_sum").over(inside)))
    blocks = (ran.groupBy(*own).agg(F.sum("pips").alias("_total"), F.max("_peak").alias("_top"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0.0)))
              .withColumn("_high", F.greatest(F.lit(0.0), F.max(F.col("_start") + F.col("_top")).over(before))))
    equity = F.col("_start") + F.col("_sum")
    return ran.join(blocks.select(*own, "_start", "_high"), own).select(
        "feed_id", "exit_ts", "trades", "pips", equity.alias("equity"),
        (F.greatest("_high", F.col("_start") + F.col("_peak")) - equity).alias("drawdown"))
