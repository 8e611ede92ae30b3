"""A trie of conversations: which beginnings they share, and what storing each beginning once saves.

A dataset of chats often holds many that branch off one beginning.  Conversations
are first rebuilt so that each starts like the first of its block of ids.  Identical
ones then collapse to one weighted sequence with the list of ids that end there.
Sequences that are the beginning of another one are no leaves; an anti-join finds
them.  Every sequence gives its beginnings, and their weights add up to the nodes.

A beginning is named by 128 bits: its turns' hashes, each mixed with the turn's
place, combined by exclusive or.  Only hashes are shuffled, never texts, and a
conversation of any length is worked on in chunks of turns.

Turns with one number follow by role, then by the hash of their text; repeated rows
are turns of their own.  Null roles and texts are empty; null turn numbers come first.
Rows without ``conv_id`` belong to no conversation.  An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstrength.operators.sequence import ROW, number_rows
from fxstrength.session import cut_lineage

BLOCK_IDS = 5
MOST_SHARED = 8
CHUNK_TURNS = 4096
CHUNK_IDS = 4096
SPLITS = 1024
NODE = ["a", "b", "depth"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The place, hashes and size of every turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-(1 << 62)))
    order = [F.col("turn").asc_nulls_first(), "role", "a", "b"]
    return number_rows(turns, ["conv_id"], order, chunk).select("conv_id", F.col(ROW).alias("place"), "a", "b", "bytes")


def rebuilt(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every conversation's length and turns after it took its beginning from the first of its block."""
    lengths = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own"))
    shared = F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)
    first = lengths.select(F.col("conv_id").alias("first"), F.col("own").alias("of_first"))
    taken = F.least("shared", F.coalesce("of_first", F.lit(0)))
    plan = (lengths.withColumn("shared", shared).withColumn("first", F.col("conv_id") - F.col("conv_id") % BLOCK_IDS)
            .join(first, "first", "left").withColumn("taken", taken)
            .withColumn("length", F.col("taken") + F.greatest(F.lit(0), F.col("own") - F.col("shared"))))
    begin = (plan.select("conv_id", "first", "shared", "length")
             .join(turns.where(F.col("place") < MOST_SHARED).withColumnRenamed("conv_id", "first"), "first")
             .where("place < shared").withColumn("depth", F.col("place") + 1))
    rest = (turns.join(plan.select("conv_id", "shared", "taken", "length"), "conv_id")
            .where("place >= shared").withColumn("depth", F.col("place") + 1 - F.col("shared") + F.col("taken")))
    columns = ["conv_id", "length", "depth", "a", "b", "bytes"]
    return plan.select("conv_id", "length"), begin.select(*columns).unionByName(rest.select(*columns))


def running(rows: DataFrame, key: str, place: Column, columns: list[str], total: Callable, add: Callable) -> DataFrame:
    """``rows`` with each of ``columns`` combined over the key's places so far, chunk by chunk."""
    chunked = rows.withColumn("_place", place).withColumn("_chunk", F.floor(F.col("_place") / CHUNK_TURNS))
    inside = Window.partitionBy(key, "_chunk").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (chunked.groupBy(key, "_chunk").agg(*[total(c).alias(c) for c in columns])
              .select(key, "_chunk", *[total(c).over(earlier).alias(f"_{c}") for c in columns]).where("_chunk > 0"))
    here = chunked.select("*", *[total(c).over(inside).alias(f"_in_{c}") for c in columns])
    return here.join(before, [key, "_chunk"], "left").select(
        *[c for c in rows.columns if c not in columns], *[add(F.col(f"_in_{c}"), F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in columns])


def beginnings(lengths: DataFrame, turns: DataFrame) -> DataFrame:
    """Every conversation's beginnings of 0, 1, ... turns, each with its name and that of the one before."""
    placed = turns.withColumns({c: F.xxhash64("depth", c) for c in "ab"}).withColumns({"own_a": F.col("a"), "own_b": F.col("b")})
    named = running(placed, "conv_id", F.col("depth") - 1, ["a", "b"], F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    zero = F.lit(0).cast("long")
    empty = lengths.select("conv_id", "length", *[zero.alias(c) for c in ("depth", "a", "b", "bytes", "own_a", "own_b")])
    return named.unionByName(empty).withColumns(
        {f"before_{c}": F.col(c).bitwiseXOR(F.col(f"own_{c}")) for c in "ab"}).drop("own_a", "own_b")


def sequences(begun: DataFrame) -> DataFrame:
    """Distinct whole conversations: how many there are of each, the smallest id and the digest of all ids."""
    ends = begun.where("depth = length").groupBy(*NODE, F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk")).agg(
        F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each run of chunks with one name; only the running digest is kept."""
        names, rows = [*NODE, "weight", "conv_id", "ends_sha256"], []
        open_node, weight, least, state = None, 0, None, None
        for batch in batches:
            for *node, count, first, ids in zip(*[batch.column(c).to_pylist() for c in [*NODE, "weight", "conv_id", "ids"]], strict=True):
                if node != open_node:
                    if open_node:
                        rows.append([*open_node, weight, least, state.hexdigest()])
                    open_node, weight, least, state = node, 0, first, hashlib.sha256()
                state.update(("," if weight else "").encode() + ids.encode())
                weight += count
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)
                rows = []
        if open_node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in [*open_node, weight, least, state.hexdigest()]], names)

    return (ends.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
            .mapInArrow(digest, "a long, b long, depth long, weight long, conv_id long, ends_sha256 string"))


def subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """What each node's subtree saves.

    A node's own saving is booked on one leaf below it, so that the savings of a
    subtree are those booked on its leaves at the node's depth or deeper.
    """
    booked = nodes.select(F.col("leaf").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    to_leaves = paths.where("is_leaf").select("conv_id", "length", *NODE).join(booked, ["conv_id", "depth"], "left").fillna(0, "saved_tokens")
    deeper = running(to_leaves, "conv_id", F.col("length") - F.col("depth"), ["saved_tokens"], F.sum, lambda x, y: x + y)
    return deeper.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"))


def with_relatives(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their number of children and the parent's id.

    A parent may have a large part of all nodes as children.  They are dealt over
    ``SPLITS`` groups, and the parent's id goes to the groups before it goes to them.
    """
    above = {"before_a": "a", "before_b": "b", "before": "depth"}
    children = nodes.where("depth > 0").withColumns({"before": F.col("depth") - 1, "split": F.pmod(F.xxhash64("a", "b"), F.lit(SPLITS))})
    groups = children.groupBy(*above, "split").agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(*[F.col(c).alias(name) for name, c in above.items()], F.col("conv_id").alias("parent_conv_id"))
    informed = children.select(*NODE, *above, "split").join(
        groups.join(parents, list(above)).drop("n_children"), [*above, "split"]).select(*NODE, "parent_conv_id")
    counts = groups.groupBy(*[F.col(name).alias(c) for name, c in above.items()]).agg(F.sum("n_children").alias("n_children"))
    return nodes.join(informed, NODE, "left").join(counts, NODE, "left").fillna(0, "n_children")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the rebuilt conversations."""
    begun = cut_lineage(beginnings(*rebuilt(cut_lineage(ordered_turns(conversations), "turns"))), "beginnings")
    whole = cut_lineage(sequences(begun), "sequences")
    inner = begun.where("depth < length").select(*NODE).distinct()
    leaves = whole.join(inner, NODE, "left_anti").select("conv_id", F.lit(True).alias("is_leaf"))
    weighted = whole.select("conv_id", "weight").join(leaves, "conv_id", "left").fillna(False, "is_leaf")
    paths = cut_lineage(begun.join(weighted, "conv_id"), "weighted-beginnings")
    nodes = cut_lineage(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum(F.col("is_leaf").cast("long")).alias("n_leaves"),
        F.min(F.when(F.col("is_leaf"), F.col("conv_id"))).alias("leaf"),
        *[F.min(c).alias(c) for c in ("bytes", "before_a", "before_b")]), "trie-nodes")
    none = hashlib.sha256(b"").hexdigest()
    return (with_relatives(nodes).join(subtree_sums(paths, nodes), NODE).join(whole.select(*NODE, "ends_sha256"), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256")))
