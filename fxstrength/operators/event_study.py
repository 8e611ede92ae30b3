"""How far pairs move after a signal, compared with any other minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstrength.functions.columns import minute_of_day, whole_minutes
from fxstrength.sources.parameters import Instrument

HORIZONS = (5, 15, 30, 60, 120, 240)


def later_moves(bars: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Each bar with ``later_<h>``: the change of the close to the bar at exactly h minutes later, if there is one.

    One window pass per feed, pair and day serves all horizons.  The first bars of a
    day are copied to the day before, whose last bars look ahead to them.
    """
    longest = max(horizons)
    if longest > 1440:
        raise ValueError("horizons reach a day ahead at most")
    home = F.to_date("ts")
    days = F.when(minute_of_day(F.col("ts")) < longest, F.array(home, F.date_sub(home, 1))).otherwise(F.array(home))
    minute = whole_minutes(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    copies = bars.select("feed_id", "pair", "ts", "close", minute.alias("_minute"), F.explode(days).alias("_day"))
    ahead = Window.partitionBy("feed_id", "pair", "_day").orderBy("_minute")
    moves = [(F.first("close").over(ahead.rangeBetween(h, h)) - F.col("close")).alias(f"later_{h}") for h in horizons]
    return copies.select("*", *moves).where(F.col("_day") == home).drop("_minute", "_day", "close")


def event_study(moves: DataFrame, signals: DataFrame, basket: dict[str, Instrument], horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Mean move in pips and share of gains after signals and after all bars, per side, pair and horizon."""
    sides = {"buy": 1, "sell": -1}
    at = signals.groupBy("feed_id", "ts").agg(*[F.max(F.col("side") == side).alias(side) for side in sides])
    measures = []
    for h in horizons:
        move = F.col(f"later_{h}") * F.col("usd_sign") / F.col("pip")
        measures += [F.count(move).alias(f"n_{h}"), F.avg(move).alias(f"all_{h}")]
        for side, way in sides.items():
            own = F.when(F.col(side), way * move)
            measures += [F.count(own).alias(f"{side}_n_{h}"), F.avg(own).alias(f"{side}_mean_{h}"),
                         F.avg((own > 0).cast("double")).alias(f"{side}_up_{h}")]
    pairs = moves.sparkSession.createDataFrame([(i.pair, i.usd_sign, i.pip) for i in basket.values()], "pair string, usd_sign int, pip double")
    found = moves.join(F.broadcast(pairs), "pair").join(at, ["feed_id", "ts"], "left").groupBy("pair").agg(*measures)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    rows = F.array(*[
        F.struct(F.lit(side).alias("side"), F.lit(h).alias("horizon"), count(f"{side}_n_{h}").alias("signals"),
                 F.col(f"{side}_mean_{h}").alias("mean_move"), F.col(f"{side}_up_{h}").alias("share_positive"),
                 count(f"n_{h}").alias("bars"), (way * F.col(f"all_{h}")).alias("mean_move_all"))
        for side, way in sides.items() for h in horizons])
    return pairs.select("pair").join(found, "pair", "left").select("pair", F.inline(rows)).select(
        "side", "pair", "horizon", "signals", "mean_move", "share_positive", "bars", "mean_move_all")
