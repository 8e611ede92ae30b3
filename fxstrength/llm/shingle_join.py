"""Similarity join of documents on the Jaccard index of their word shingles.

A document's set holds its distinct 5-word shingles, in lower case; one with
fewer words is a single shingle.  Two documents link when their sets share at
least three quarters of their union.  The result names each document's
component: the documents it reaches over links.

How it scales:

1. Every shingle goes, in packed arrays, to the task that counts its documents.
   Only shingles that at least two documents hold come back, so a document
   whose other shingles are too many to link with anything is out at once.
2. What is left is one global order, rarest shingles first.  Linked documents
   share a shingle within the first part of both sets.
3. Candidates are compared in a prefix tree of the ordered sets: sets with a
   common beginning share its overlap with the set they are compared to, and a
   branch ends where what remains can no longer reach the overlap needed.
4. In rounds, each document meets a few others that it is not connected with and
   shares most beginnings with, which joins up groups of copies without
   comparing all their pairs.  When two rounds find hardly a link, every pair left that
   shares a beginning and is not connected is compared, so no link that matters
   to the result is missed.

Null or empty texts, or ones without words, have no shingles and are linked
with nothing.  Each row is a document; equal texts always link.  Rows without a
``doc_id`` take part, and a component is named by the smallest id it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.llm.components import connected_components
from fxstrength.llm.packed import squeeze, unsqueeze
from fxstrength.llm.tables import id_and_text, map_batches
from fxstrength.llm.words import Words, mix, slices
from fxstrength.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 75            # of the union that two linked sets share
HASH_BITS = 54
CHUNK = 1_000_000       # shingles packed together before they are dealt out
TASK_TEXT = 6_000_000   # bytes of text whose shingles one counting task gets
WORTHWHILE = 50         # rounds end when, twice in a row, so many comparisons give one link or less
MEETINGS = 8            # sets that one set is compared with in a later round
PARTNERS = 1_000        # sets that one task compares with another set at a time

_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_LOW = np.uint64((1 << HASH_BITS) - 1)
_SHIFT = np.uint64(HASH_BITS)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and the sets' offsets; at most 1024 texts."""
    words = Words(column)
    counts, size = words.counts(), len(words.hashes)
    text = np.repeat(np.arange(len(column), dtype=np.uint64), counts)
    last = np.repeat(words.first[1:], counts)
    rolling, among, short = words.hashes.copy(), np.arange(size), []
    for n in range(1, SHINGLE_WORDS + 1):
        if n > 1:
            among = among[among + n <= last[among]]
            rolling[among] = rolling[among] * _STEP + words.hashes[among + n - 1]
        if n < SHINGLE_WORDS:
            whole = words.first[:-1][counts == n]
            short.append((text[whole] << _SHIFT) | (mix(rolling[whole] + np.uint64(n)) & _LOW))
    keys = np.concatenate([(text[among] << _SHIFT) | (mix(rolling[among]) & _LOW), *short])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]
    return keys & _LOW, np.searchsorted(keys >> _SHIFT, np.arange(len(column) + 1, dtype=np.uint64))


def _deal(refs, doc_ids, sizes, digests, hashes, owners, tasks: int):
    """Rows of one chunk: its documents, and for every counting task its sorted shingles and their owners."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    edges = np.searchsorted(hashes, (np.arange(tasks + 1, dtype=object) * (1 << HASH_BITS) // tasks).astype(np.uint64))
    rows = [(int(mix(refs[:1])[0] % np.uint64(tasks)), squeeze(refs), squeeze(doc_ids.view(np.uint64)), squeeze(sizes), squeeze(digests))]
    base = int(refs[0])
    for task in np.flatnonzero(np.diff(edges)):
        own = slice(edges[task], edges[task + 1])
        steps = np.diff(hashes[own], prepend=np.uint64(0))
        rows.append((int(task), squeeze(owners[own] - np.uint64(base)), None, squeeze(steps), squeeze(np.array([base]))))
    names = ["task", "refs", "doc_ids", "numbers", "digests"]
    return pa.RecordBatch.from_pydict(
        dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)),
        schema=pa.schema([("task", pa.int32()), *[(n, pa.binary()) for n in names[1:]]]))


def _chunks(docs: DataFrame, tasks: int) -> DataFrame:
    def run(batches):
        row, held, n = TaskContext.get().partitionId() << 40, [], 0

        def flush():
            return _deal(*[np.concatenate(x) for x in zip(*held, strict=True)], tasks)

        for batch in batches:
            for piece in slices(batch, "text", max_rows=1024):
                hashes, first = shingle_sets(piece.column("text"))
                sizes = np.diff(first)
                refs = np.arange(row, row + len(piece), dtype=np.uint64)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])[first]
                ids = piece.column("doc_id")
                ids = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
                held.append((refs, ids, sizes, mix(np.diff(sums) + sizes.astype(np.uint64)), hashes, np.repeat(refs, sizes)))
                row, n = row + len(piece), n + len(hashes)
                if n >= CHUNK:
                    yield flush()
                    held, n = [], 0
        if held:
            yield flush()

    return id_and_text(docs).mapInArrow(run, "task int, refs binary, doc_ids binary, numbers binary, digests binary")


def _count(table: pa.Table, blocks: int) -> pa.Table:
    """Shingles of at least two documents, with their rank, dealt out by document."""
    columns = table.select(["refs", "doc_ids", "numbers", "digests"]).to_pydict()
    refs, hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], []
    for own, ids, numbers, digests in zip(*columns.values(), strict=True):
        if ids is None:
            refs.append(unsqueeze(own) + unsqueeze(digests)[0])
            hashes.append(np.cumsum(unsqueeze(numbers)))
            continue
        own, ids, numbers, digests = map(unsqueeze, (own, ids, numbers, digests))
        block = mix(own) % np.uint64(blocks)
        for b in np.unique(block):
            at = block == b
            rows.append((int(b), squeeze(own[at]), squeeze(ids[at]), squeeze(numbers[at]), squeeze(digests[at])))
    refs, hashes = np.concatenate(refs), np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    refs, hashes = refs[order], hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
    counts = np.diff(np.append(starts, len(hashes)))
    common = np.repeat(counts > 1, counts)
    # Rank: rarest first, ties by hash; a shingle has the same rank in every set.
    rank = (np.minimum(np.repeat(counts, counts)[common], 511).astype(np.uint64) << _SHIFT) | hashes[common]
    refs = refs[common]
    block = mix(refs) % np.uint64(blocks)
    order = np.argsort(block, kind="stable")
    edges = np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(edges)):
        own = order[edges[b]:edges[b + 1]]
        rows.append((int(b), squeeze(refs[own]), None, squeeze(rank[own]), None))
    names = ["block", "refs", "doc_ids", "numbers", "digests"]
    return pa.table([pa.array([r[i] for r in rows], pa.int32() if i == 0 else pa.binary()) for i in range(5)], names)


def least_shared(size):
    """Fewest shingles that a set of ``size`` must share with any set it links to."""
    return -(-PERCENT * size // 100)


def _collect(table: pa.Table) -> pa.Table:
    """One row per document; ``ranks`` only where enough shingles are shared to link."""
    columns = table.select(["refs", "doc_ids", "numbers", "digests"]).to_pydict()
    known, shared = [], [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for own, ids, numbers, digests in zip(*columns.values(), strict=True):
        if ids is None:
            shared.append((unsqueeze(own), unsqueeze(numbers)))
        else:
            known.append(tuple(map(unsqueeze, (own, ids, numbers, digests))))
    refs, ids, sizes, digests = (np.concatenate(x) for x in zip(*known, strict=True))
    owners, ranks = (np.concatenate(x) for x in zip(*shared, strict=True))
    order = np.lexsort((ranks, owners))
    owners, ranks = owners[order], ranks[order]
    low, high = np.searchsorted(owners, refs), np.searchsorted(owners, refs, side="right")
    sizes = sizes.astype(np.int64)
    able = (sizes > 0) & (high - low >= least_shared(sizes))
    return pa.table({
        "ref": pa.array(refs.astype(np.int64)),
        "doc_id": pa.array(ids.view(np.int64), mask=ids.view(np.int64) == np.iinfo(np.int64).min),
        "size": pa.array(sizes), "digest": pa.array(digests.view(np.int64)),
        "ranks": pa.array([ranks[a:b].astype("<u8").tobytes() if ok else None for a, b, ok in zip(low, high, able, strict=True)], pa.binary()),
    })


def ranked_sets(docs: DataFrame) -> DataFrame:
    """Every row's set size and digest, and its shared shingles in the global order if it may link."""
    text = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(text // TASK_TEXT) + 1
    counted = _chunks(docs, tasks).groupBy("task").applyInArrow(
        lambda table: _count(table, tasks), "block int, refs binary, doc_ids binary, numbers binary, digests binary")
    return counted.groupBy("block").applyInArrow(
        _collect, "ref long, doc_id long, size long, digest long, ranks binary")


def _beginnings(sets: DataFrame) -> DataFrame:
    """Shingles among which a set meets its links: with larger sets (``small``), or with any.

    ``left`` is how many shared shingles the set has from this one on, and
    ``alone`` how many that no other set has.
    """

    def rows(batch):
        ranks, facts = [np.zeros(0, np.int64)], [np.zeros((0, 5), np.int64)]
        for ref, size, packed in zip(*(batch.column(c).to_pylist() for c in ("ref", "size", "ranks")), strict=True):
            own = np.frombuffer(packed, "<i8")
            alone = size - len(own)
            place = np.arange(size - least_shared(size) + 1 - alone)
            small = place < size + -6 * size // 7 + 1 - alone
            ranks.append(own[:len(place)])
            facts.append(np.column_stack([np.broadcast_to([ref, size, alone], (len(place), 3)), len(own) - place, small]))
        facts = np.concatenate(facts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(ranks)), *(pa.array(facts[:, i]) for i in range(4)), pa.array(facts[:, 4] == 1)],
            ["rank", "ref", "size", "alone", "left", "small"])

    return map_batches(sets.select("ref", "size", "ranks"), rows, "rank long, ref long, size long, alone long, left long, small boolean")


def tree_links(query: np.ndarray, size: int, sets: list[np.ndarray], sizes: list[int]) -> list[int]:
    """Which ordered ``sets`` link to ``query``, by walking the prefix tree that they form in sorted order."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
    found, path, overlap, dead = [], np.zeros(0, np.int64), np.zeros(1, np.int64), None
    for i in order:
        own = sets[i]
        n = min(len(own), len(path))
        differ = np.flatnonzero(own[:n] != path[:n])
        common = int(differ[0]) if len(differ) else n  # depth of the node where this branch leaves the last
        need = -(-PERCENT * (size + sizes[i]) // (100 + PERCENT))
        if dead and common >= dead[0] and need >= dead[1] and len(own) <= dead[2]:
            continue
        common, dead = min(common, len(overlap) - 1), None
        counts = [overlap[:common + 1]]
        done, shared = common, int(overlap[common])
        while done < len(own):
            step = own[done:done + 64]
            at = np.searchsorted(query, step)
            hits = np.append(query, -1)[at] == step
            counts.append(shared + np.cumsum(hits))
            shared, done = int(counts[-1][-1]), done + len(step)
            if shared + min(len(own) - done, len(query) - int(at[-1])) < need:
                dead = (done, need, len(own))
                break
        path, overlap = own, np.concatenate(counts)
        if not dead and shared >= need:
            found.append(i)
    return found


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets link."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("_parts"))
    dealt = pairs.join(parts, "a").withColumn("_part", F.pmod(F.xxhash64("b"), "_parts"))
    members = dealt.join(sets.select(F.col("ref").alias("b"), "size", "ranks"), "b").select("a", "_part", "b", "size", "ranks")
    own = (parts.join(sets.select(F.col("ref").alias("a"), "size", "ranks"), "a")
           .select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"),
                   F.col("a").alias("b"), "size", "ranks"))

    def group(table: pa.Table) -> pa.Table:
        a, b, sizes = (table.column(c).to_pylist() for c in ("a", "b", "size"))
        sets = [np.frombuffer(x, "<i8") for x in table.column("ranks").to_pylist()]
        me = b.index(a[0])
        others = [i for i in range(len(b)) if i != me]
        links = tree_links(sets[me], sizes[me], [sets[i] for i in others], [sizes[i] for i in others])
        return pa.table({"a": pa.array([a[0]] * len(links), pa.int64()), "b": pa.array([b[others[i]] for i in links], pa.int64())})

    return members.unionByName(own).groupBy("a", "_part").applyInArrow(group, "a long, b long")


def _placed(beginnings: DataFrame, components: DataFrame | None) -> DataFrame:
    """``beginnings`` with the component of each set; at first every set is one."""
    if components is None:
        return beginnings.withColumn("component", F.col("ref"))
    return beginnings.join(components, F.col("ref") == F.col("node"), "left").select(
        *beginnings.columns, F.coalesce("component", "ref").alias("component"))


def _with_main(placed: DataFrame) -> DataFrame:
    """Beginnings that several components have, with the component that most sets there are in."""
    per_part = placed.groupBy("rank", "component").agg(F.count("*").alias("_n"))
    main = (per_part.groupBy("rank").agg(F.max_by("component", F.struct("_n", "component")).alias("_main"), F.count("*").alias("_parts"))
            .where("_parts > 1").select("rank", "_main"))
    return placed.join(main, "rank")


def _nearest(placed: DataFrame, turn: int) -> DataFrame:
    """Sets with those of other components that they share most beginnings with.

    For each shingle only one set is asked: first that with the fewest shingles
    of its own, which among edited copies is the text they were made from.  In
    later turns the sets outside a shingle's main component ask, by turns,
    another set outside it or one inside, drawn anew for every shingle, and
    each set meets up to ``MEETINGS`` of them.
    """
    asking, asked, order = placed, placed, F.col("alone")
    if turn:
        mixed = _with_main(placed)
        asking = mixed.where("component <> _main")
        asked = asking if turn % 2 else mixed.where("component = _main")
        order = F.xxhash64("ref", "rank", F.lit(turn))
    centre = asked.groupBy("rank").agg(F.min(F.struct(order.alias("order"), "ref", "component")).alias("_centre"))
    met = (asking.join(centre, "rank").where("_centre.component <> component")
           .groupBy("ref", F.col("_centre.ref").alias("_to")).agg(F.count("*").alias("_n")))
    closest = F.slice(F.sort_array(F.collect_list(F.struct("_n", "_to")), asc=False), 1, MEETINGS if turn else 1)
    return met.groupBy("ref").agg(closest.alias("_closest")).select(F.explode("_closest._to").alias("a"), F.col("ref").alias("b"))


def _unconnected(placed: DataFrame) -> DataFrame:
    """All pairs of different components that share a beginning and may still link by their sizes."""
    mixed = _with_main(placed)
    # Of two sets in different components, at least one is outside the shingle's main one.
    apart = mixed.where("component <> _main").select("rank", *[F.col(c).alias("_" + c) for c in ("ref", "size", "left", "small", "component")])
    smaller = F.when(F.col("size") < F.col("_size"), F.col("small")).when(F.col("size") > F.col("_size"), F.col("_small")).otherwise(F.col("small") | F.col("_small"))
    # From the first shingle that both have, enough must be left on either side.
    enough = F.least("left", "_left") * (100 + PERCENT) >= (F.col("size") + F.col("_size")) * PERCENT
    pairs = mixed.join(apart, "rank").where((F.col("component") != F.col("_component")) & smaller & enough)
    return pairs.select(F.least("ref", "_ref").alias("a"), F.greatest("ref", "_ref").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``."""
    rows = cut_lineage(ranked_sets(docs), "shingle-sets")
    sets = cut_lineage(rows.where("ranks IS NOT NULL").dropDuplicates(["size", "digest"]), "distinct-sets")
    beginnings = cut_lineage(_beginnings(sets), "set-beginnings")
    links, components, turn, poor = None, None, 0, 0
    while poor < 2:
        placed = _placed(beginnings, components)
        pairs = cut_lineage(_nearest(placed, turn), "set-pairs")
        found = cut_lineage(_compare(pairs, sets), "set-links")
        n_found, turn = found.count(), turn + 1
        if n_found:
            links = found if links is None else links.unionByName(found)
            components = cut_lineage(connected_components(links), "set-components")
            placed = _placed(beginnings, components)
        poor = poor + 1 if n_found * WORTHWHILE <= pairs.count() else 0
    found = cut_lineage(_compare(cut_lineage(_unconnected(placed), "set-pairs"), sets), "set-links")
    components = connected_components(found if links is None else links.unionByName(found))

    # Equal sets have one class; classes of one component share its number.
    classes = (sets.join(components, F.col("ref") == F.col("node"), "inner")
               .select(F.col("size").alias("_size"), F.col("digest").alias("_digest"), "component"))
    named = rows.join(classes, (F.col("size") == F.col("_size")) & (F.col("digest") == F.col("_digest")), "left")
    part = (F.when(F.col("size") == 0, F.struct(F.lit("empty").alias("kind"), F.col("ref").alias("name")))
            .when(F.col("component").isNotNull(), F.struct(F.lit("linked").alias("kind"), F.col("component").alias("name")))
            .otherwise(F.struct(F.lit("equal").alias("kind"), F.col("digest").alias("name"))))
    named = named.select("doc_id", "size", part.alias("_part"))
    least = named.groupBy("_part").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "_part").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
