"""Clusters, source mixes and conversation tries against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxstrength.llm import centroids, conversation_trie, source_mix


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_clusters(rows):
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, sha(f"3:{r[0]}"), r[1]))[:8]
    centres = [v for _, v in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))
    for _ in range(10):
        groups = defaultdict(list)
        for _, v in kept:
            groups[near(v)[1]].append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k], strict=True)] if k in groups else c for k, c in enumerate(centres)]
    found = [(i, *near(v)) for i, v in kept]
    inertia = Counter()
    for _, distance, k in found:
        inertia[k] += distance
    return Counter((i, k, d, inertia[k], inertia.total(), sha(",".join(map(str, centres[k])))) for i, d, k in found)


@pytest.mark.parametrize("count", [300, 3, 0])
def test_clusters_equal_plain_ones(spark, count):
    rng = np.random.default_rng(4)
    vector = lambda: [float(x) for x in rng.normal(0, 1, 64).astype(np.float32)]
    rows = [(i, vector(), 1) for i in range(count)]
    if count:
        odd = [None, [], [0.5] * 63, [*[0.5] * 63, None], [*[0.5] * 63, math.nan], [*[0.5] * 63, -math.inf]]
        rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(None, vector(), 1), rows[0], *[(2000 + i, rows[1][1], 1) for i in range(count // 3)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(3)
    got = centroids.cluster(table)
    assert Counter(map(tuple, got.collect())) == plain_clusters(rows)


def test_huge_components_overflow_nothing(spark):
    rows = [(i, [3e38 * (-1) ** i] * 64) for i in range(9)]
    got = centroids.cluster(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id % 2: r.cluster for r in got}.keys() == {0, 1}
    assert {r.distance for r in got} == {0}


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_DOCUMENTS", 100)
    rng = np.random.default_rng(5)
    names = ["b", "a", "é", "B", None, "", "tiny", "none"]
    share = [0.4, 0.2, 0.1, 0.1, 0.1, 0.1]
    rows = [(i, "w x " * int(rng.integers(0, 200)), names[rng.choice(6, p=share)], 1.0) for i in range(900)]
    rows += [(900, "one two\x0bthree", "tiny", 1.0), (901, None, "none", 1.0), (None, "four " * 50, "a", 1.0), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double").repartition(5)
    mixed = source_mix.mix(docs)
    got = mixed.collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += size(text)
    targets = plain_targets(sizes)
    assert Counter((r.doc_id, r.source, r.size, r.source_size) for r in got) == Counter((i, s, size(t), sizes[s]) for i, t, s, _ in rows)
    assert all(math.isclose(r.target, targets[r.source], abs_tol=1e-6) for r in got)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= max(2 * source_mix.BLOCK_WORDS, 0.01 * targets[s]) for s in sizes)
    assert Counter(got) == Counter(source_mix.mix(docs.repartition(2)).collect())
    assert source_mix.mix(docs.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 12345])
def test_blocks_go_to_the_highest_quotients(spark, seats):
    rng = np.random.default_rng(seats)
    weights = {f"p{i:02}": float(w) for i, w in enumerate([*rng.pareto(0.7, 40), 0, 0, 5, 5, 5])}
    heap = [(-w, p, 1) for p, w in weights.items()]
    heapq.heapify(heap)
    want = dict.fromkeys(weights, 0)
    for _ in range(seats):
        _, party, quotient = heapq.heappop(heap)
        want[party] += 1
        heapq.heappush(heap, (-weights[party] / (quotient + 2), party, quotient + 2))
    parties = spark.createDataFrame([(p, w, seats) for p, w in weights.items()], "party string, weight double, seats long")
    got = source_mix.apportion(parties, [F.lit(0)], "party", "weight", "seats", "won").collect()
    assert {r.party: r.won for r in got} == want


def plain_trie(rows):
    """Nodes by brute force; ``rows`` have no equal turn numbers with different texts."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv_id].append((role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for c in turns:
        shared = zlib.crc32(str(c).encode()) % 9
        whole = tuple(turns.get(c - c % 5, [])[:shared] + turns[c][shared:])
        ends[whole].append(c)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].add(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
                    sha(",".join(map(str, sorted(ends[n]))))) for n, m in members.items())


@pytest.mark.parametrize("chunk", [4096, 3])
def test_trie_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversation_trie, "CHUNK_TURNS", chunk)
    monkeypatch.setattr(conversation_trie, "CHUNK_IDS", 7 if chunk == 3 else 4096)
    rng = np.random.default_rng(6)
    says = ["", "hi", "né", "go on", None]  # made up for the test
    rows = []
    for c in range(150):
        if c % 10 != 5:  # some blocks lack their first conversation
            rows += [(c, t if t else None, ["user", "bot", None][t % 3], says[rng.choice(5, p=[.05, .7, .1, .1, .05])])
                     for t in range(int(rng.choice([1, 2, 3, 9, 14])))]
    rows += [(None, 0, "user", "hi"), (200, 5, "user", "x" * 100_000), (1 << 40, 0, "user", "hi"), (201, 1, "a", "b"), (201, 1, "a", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x")).repartition(4)
    assert Counter(map(tuple, conversation_trie.prefix_trie(table).collect())) == plain_trie(rows)


def test_trie_of_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
