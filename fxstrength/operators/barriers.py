"""Trades labelled for many distances of profit target and stop at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.operators import outcomes as outcome_ops
from fxstrength.session import cut_lineage
from fxstrength.sources.parameters import Instrument

DISTANCES = (5, 10, 15, 20, 30, 50)
TRADE = ["feed_id", "side", "ts", "pair"]


def sweep_barriers(entries: DataFrame, bars: DataFrame, basket: dict[str, Instrument], distances: tuple[int, ...] = DISTANCES) -> DataFrame:
    """Trades, wins and pips per pair, side, target and stop, for all combinations of ``distances``.

    The first touch is searched once for every distance above and below an entry;
    each combination then takes the earlier one of its two barriers.
    """
    pips = F.create_map(*[F.lit(x) for i in basket.values() for x in (i.pair, float(i.pip))])
    listed = F.array(*map(F.lit, distances))
    far = F.col("distance").cast("double") * pips[F.col("pair")]
    single = (entries.where("entry IS NOT NULL").select(*TRADE, "entry", F.explode(listed).alias("distance"))
              .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("above"))
              .withColumn("lower", F.when(F.col("above"), float("-inf")).otherwise(F.col("entry") - far))
              .withColumn("upper", F.when(F.col("above"), F.col("entry") + far).otherwise(float("inf"))))
    touched = outcome_ops.first_touch(single, bars, ["feed_id", "distance", "above"])
    exits = touched.groupBy(*TRADE).agg(*[
        F.map_from_entries(F.collect_list(F.when(F.col("above") == above, F.struct("distance", "exit_ts")))).alias(name)
        for name, above in (("_above", True), ("_below", False))])
    both = (entries.join(exits, TRADE).select(*TRADE, "dir", "entry", "_above", "_below", F.explode(listed).alias("target"))
            .select("*", F.explode(listed).alias("stop")))
    rising = F.col("dir") > 0
    up = F.col("_above")[F.when(rising, F.col("target")).otherwise(F.col("stop"))]
    down = F.col("_below")[F.when(rising, F.col("stop")).otherwise(F.col("target"))]
    keys = ["feed_id", "target", "stop"]
    trades = cut_lineage(both.withColumn("exit_ts", F.least(up, down)).select(
        *keys, "side", "ts", "pair", "dir", "entry", "exit_ts", F.coalesce(down == F.col("exit_ts"), F.lit(False)).alias("hit_lower"),
        F.coalesce(up == F.col("exit_ts"), F.lit(False)).alias("hit_upper")), "barrier-trades")
    touches = trades.drop("dir", "entry")
    labelled = outcome_ops.outcomes(trades, touches, outcome_ops.admit(touches, keys), keys)
    won = F.col("label") == 1
    sums = (labelled.where(F.col("status").isin("win", "loss", "both")).groupBy("pair", "side", "target", "stop")
            .agg(F.count(F.lit(1)).alias("trades"), F.count_if(won).alias("wins"),
                 F.sum(F.when(won, F.col("target")).otherwise(-F.col("stop")).cast("double")).alias("pips")))
    grid = entries.sparkSession.createDataFrame(
        [(i.pair, side, target, stop) for i in basket.values() for side in ("buy", "sell") for target in distances for stop in distances],
        "pair string, side string, target int, stop int")
    return grid.join(sums, ["pair", "side", "target", "stop"], "left").select(
        "pair", "side", "target", "stop", F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"), F.coalesce("pips", F.lit(0.0)).alias("pips"),
        (F.col("pips") / F.col("trades")).alias("mean_pips"))
