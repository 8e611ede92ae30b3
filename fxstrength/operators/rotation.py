"""Holding the strongest currency against the weakest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.operators.sequence import trailing_window
from fxstrength.session import cut_lineage


def holdings(strengths: DataFrame) -> DataFrame:
    """One row per stretch of samples with the same strongest and weakest currency.

    ``strengths`` has ``feed_id``, ``ts`` and ``currencies``, an array of (ccy, strength, value)
    in alphabetical order.  A feed's first sample has no strengths yet and is left out.
    Each holding ends where the next begins, or at the feed's last sample.
    """
    ranked = F.transform("currencies", lambda c, i: F.struct(c["strength"], -i, c["ccy"].alias("ccy")))
    values = F.map_from_entries(F.transform("currencies", lambda c: F.struct(c["ccy"], c["value"])))
    picked = strengths.select("feed_id", "ts", values.alias("value"), F.array_max(ranked)["ccy"].alias("bought"), F.array_min(ranked)["ccy"].alias("sold"))
    # Both the changes and each feed's end are taken from it.
    numbered = cut_lineage(trailing_window(picked, ["feed_id"], ["ts"], 1, lambda w: [
        F.lag(F.struct("bought", "sold")).over(w).alias("_before")], keep_row_number=True).where("_rn > 0"), "strongest-and-weakest")
    changes = numbered.where((F.col("_rn") == 1) | (F.struct("bought", "sold") != F.col("_before"))).drop("_before")
    ends = (numbered.groupBy("feed_id").agg(F.max_by(F.struct("ts", "value", "bought", "sold", (F.col("_rn") + 1).alias("_rn")), "_rn").alias("end"))
            .select("feed_id", "end.*"))
    edges = changes.unionByName(ends).withColumnRenamed("_rn", "_place")
    start = F.struct("ts", "_place", "bought", "sold", (F.col("value")[F.col("bought")] / F.col("value")[F.col("sold")]).alias("rate"))
    closed = trailing_window(edges, ["feed_id"], ["_place"], 1, lambda w: [F.lag(start).over(w).alias("s")]).where("s IS NOT NULL")
    rate = F.col("value")[F.col("s.bought")] / F.col("value")[F.col("s.sold")]
    return closed.select("feed_id", F.col("s.ts").alias("start_ts"), F.col("ts").alias("end_ts"), "s.bought", "s.sold",
                         (F.col("_place") - F.col("s._place")).alias("samples"), (100 * (rate / F.col("s.rate") - 1)).alias("gain"))
