"""Mixing sources to target weights, in blocks of words apportioned by highest quotients.

Sources take turns at the weights and share a budget in proportion to them.  No
source gives more than ``MOST_REPEATS`` times its words; what it can't give is
shared among the others.  Blocks of equal size go to the sources by the
Sainte-Lague rule (highest quotients of the target over 1, 3, 5, ...) and a
source's blocks go to its shards by the same rule.  Each shard has its documents
in a seeded order and takes its blocks from the front, starting over at the end.

Shards hold a bounded number of documents, so a source of any size spreads over
many tasks.  Only DataFrame functions run here.  Only as many quotients are
compared as there are parties: the blocks that each is sure of are counted.

A null text has no words and gives none.  Null is a source of its own, the last.
Each row is a document: repeated rows are taken from as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstrength.session import cut_lineage

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 20_000
SEED = 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """``sources`` (_source, source_size) with the words that each should give.

    With sources in order of the budget at which they run out, the level that the
    rest would share is highest where the sources before are just those that do.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.pmod(F.row_number().over(everything.orderBy("_source")) - 1, F.lit(len(weights)))
    most = F.col("source_size") * MOST_REPEATS
    runs_out = everything.orderBy(F.col("_most") / F.col("_weight"), "_source")
    before = F.coalesce(F.sum("_most").over(runs_out.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("_weight").over(runs_out.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("_weight", F.array(*map(F.lit, weights))[turn]).withColumn("_most", most)
            .withColumn("_level", (F.sum("source_size").over(everything) * budget - before) / rest)
            .withColumn("target", F.least(F.col("_most").cast("double"), F.max("_level").over(everything) * F.col("_weight")))
            .drop("_weight", "_most", "_level"))


def apportion(parties: DataFrame, group: list[Column], name: str, weight: str, seats: str, out: str) -> DataFrame:
    """``parties`` with their part of the group's ``seats`` in ``out``, by the highest quotients of ``weight``.

    With n parties, each surely gets its fair part of seats - n/2, rounded, and at
    most that of seats + n/2.  Only the few quotients in between are ranked.
    """
    own = Window.partitionBy(*group)
    half = F.count(F.lit(1)).over(own) / 2
    fair = lambda number: F.coalesce(F.try_divide(F.col(weight) * number, F.sum(weight).over(own)), F.lit(0.0))
    sure = F.greatest(F.lit(0), F.floor(fair(F.col(seats) - half) - 0.5))
    bounded = parties.withColumn("_sure", sure).withColumn("_most_seats", F.floor(fair(F.col(seats) + half) + 1.5))
    seat = (bounded.withColumn("_left", F.col(seats) - F.sum("_sure").over(own))
            .withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.greatest("_most_seats", F.col("_sure") + 1)))))
    highest = own.orderBy((F.col(weight) / (2 * F.col("_seat") - 1)).desc(), name)
    won = F.when(F.row_number().over(highest) <= F.col("_left"), 1).otherwise(0)
    return (seat.withColumn("_won", won).groupBy(*parties.columns, "_sure").agg(F.sum("_won").alias("_more"))
            .select(*parties.columns, (F.col("_sure") + F.col("_more")).alias(out)))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """Each document's words, those of its source, the source's target and the words taken."""
    # Sources keep their order with null behind all others.
    source = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), source.alias("_source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", text).alias("_order")), "document-sizes")
    shards = max(1, -(-sized.count() // SHARD_DOCUMENTS))
    dealt = sized.withColumn("_shard", F.pmod("_order", F.lit(shards)))
    found = dealt.groupBy("_source", "_shard").agg(F.sum("size").alias("_words"))

    targets = source_targets(found.groupBy("_source").agg(F.sum("_words").alias("source_size")))
    targets = targets.withColumn("_blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long"))
    targets = apportion(targets, [F.lit(0)], "_source", "target", "_blocks", "_source_blocks").drop("_blocks")
    quotas = apportion(found.join(targets, "_source"), [F.col("_source")], "_shard", "_words", "_source_blocks", "_blocks")

    start = F.sum("size").over(Window.partitionBy("_source", "_shard").orderBy("_order", "doc_id", "size")
                               .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = dealt.withColumn("_start", start).join(quotas, ["_source", "_shard"])
    given = F.col("_blocks") * block_words - F.col("_start")
    part = lambda words: F.greatest(F.lit(0), F.least(F.col("size"), words))
    taken = sum(part(given - F.col("_words") * turn) for turn in range(MOST_REPEATS))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
                         F.when(F.col("_source") != "1", F.substring("_source", 2, 1 << 30)).alias("source"))
