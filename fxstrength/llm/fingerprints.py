"""Fingerprints of texts by locally consistent parsing.

A text is cut into short phrases at places that depend on a few characters
around them only, found by deterministic coin tossing: each symbol gets the
place and value of the lowest bit in which it differs from the one before it,
and after three rounds of this the labels are so few that local maxima lie a few
symbols apart.  Phrases are named by what they hold, and the names are parsed
again.  Equal passages thus have equal phrases inside, wherever they stand.

A fingerprint holds the smallest names of the last level, and the likeness of
two is the share of common names among the smallest of both: an estimate of how
much of their phrases two texts share.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.llm.tables import id_and_text
from fxstrength.llm.words import mix, powers

LEVELS = 2
NAMES = 64
MAX_BLOCKS = 4096
BLOCK_BYTES = 16_000_000
SLICE_CHARS = 1 << 18
NO_ID = -(1 << 63)  # stands for a missing id while rows are put in order

_STEP = 0x9FB21C651E98DF25


def _next_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of many sequences; ``first`` says where each begins."""
    size = len(symbols)
    if not size:
        return symbols, first
    begins = np.zeros(size + 1, bool)
    begins[first] = True
    # Runs of one symbol become a symbol of their own, so that neighbours differ.
    differs = begins[:-1].copy()
    differs[1:] |= symbols[1:] != symbols[:-1]
    run = np.flatnonzero(differs)
    if len(run) < size:
        length = np.diff(np.append(run, size))
        symbols = np.where(length > 1, symbols[run] + (length.astype(symbols.dtype) << symbols.dtype.type(21)), symbols[run])
        first = np.searchsorted(run, first)
        begins = np.zeros(len(run) + 1, bool)
        begins[first] = True
        size = len(run)
    begins = begins[:-1]
    edges = np.flatnonzero(begins)

    labels = symbols
    for _ in range(3):
        one = labels.dtype.type(1)
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[edges] = ~labels[edges]  # a sequence never sees the one before it
        before ^= labels
        lowest = np.bitwise_count(~before & (before - one))
        labels = ((labels >> lowest) & one).astype(np.uint8) + 2 * lowest
    peaks = np.zeros(size, bool)
    peaks[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    peaks[edges[1:] - 1] = False
    peaks[edges] = True
    starts = np.flatnonzero(peaks)

    # A phrase's name adds up its symbols, each times the power of its place.
    place = np.arange(size) - np.repeat(starts, np.diff(np.append(starts, size)))
    names = np.add.reduceat(symbols * powers(_STEP, int(place.max()) + 2)[place + 1], starts)
    return mix(names), np.searchsorted(starts, first)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The smallest phrase names of each text, sorted; none for an empty text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.concatenate([[0], np.cumsum(sizes)])
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4") + np.uint32(1)
    for _ in range(LEVELS):
        symbols, first = _next_level(symbols, first)
    short = (symbols >> np.uint64(32)).astype(np.uint32)
    return [np.unique(short[a:b])[:NAMES] for a, b in zip(first, first[1:], strict=False)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common names among the smallest of both; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    return float(np.mean(counts[:NAMES] == 2))


def _bounds(docs: DataFrame) -> np.ndarray:
    """Ids that cut the documents into blocks of similar size, the smallest id first."""
    size, least = docs.agg(F.sum(F.octet_length("text")), F.min("doc_id")).first()
    if least is None:
        return np.zeros(0, np.int64)
    blocks = int(min(MAX_BLOCKS, (size or 0) // BLOCK_BYTES + 1))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks + 1)], 10 * blocks + 100)).first()[0]
    return np.unique([least, *cuts[:-1]])


def _with_next(docs: DataFrame) -> DataFrame:
    """Documents in blocks of neighbouring ids; each block ends with a copy of the next one's first."""
    docs = id_and_text(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = _bounds(docs)

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            block = np.searchsorted(bounds, ids, side="right") - 1
            heads = np.flatnonzero(bounds[block] == ids)
            for rows, blocks, copy in ((np.arange(len(ids)), block, False), (heads, (block[heads] - 1) % len(bounds), True)):
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks.astype(np.int32)), pa.array(np.full(len(rows), copy)), *part.columns], ["block", "copy", "doc_id", "text"])

    rows = docs.mapInArrow(run, "block int, copy boolean, doc_id long, text string")
    return rows.repartition(max(1, len(bounds)), "block").sortWithinPartitions("block", "copy", "doc_id", "text")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    In the edited text, the second half of the characters gives way to as many
    from the beginning of the next document by id, after the last the first.
    Null texts are empty.  Rows with one id follow each other in the order of
    their texts; a row without an id comes before all others.
    """

    def results(rows: list[tuple]) -> pa.RecordBatch:
        """For all rows but the last, which is only the next document."""
        ids, texts = [r[2] for r in rows[:-1]], [r[3] for r in rows]
        edited = [t[:len(t) - len(t) // 2] + u[:len(t) // 2] for t, u in zip(texts, texts[1:], strict=False)]
        own, other = fingerprints(texts), fingerprints(edited)
        keep = [i for i in range(len(ids)) if rows[i][0] == rows[i + 1][0] and not rows[i][1]]
        written = lambda names: names.astype(">u4").tobytes().hex()
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([None if ids[i] == NO_ID else ids[i] for i in keep], pa.int64()),
            "n_chars": pa.array([len(texts[i]) for i in keep], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in keep], pa.string()),
            "fingerprint": pa.array([written(own[i]) for i in keep], pa.string()),
            "edited_fingerprint": pa.array([written(other[i]) for i in keep], pa.string()),
            "near_edited": pa.array([likeness(own[i], other[i]) for i in keep], pa.float64()),
            "near_next": pa.array([likeness(own[i], own[i + 1]) for i in keep], pa.float64()),
        })

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(row)
                size += len(row[3])
                if size > SLICE_CHARS and len(held) > 1:
                    yield results(held)
                    held, size = held[-1:], len(row[3])
        if len(held) > 1:
            yield results(held)

    return _with_next(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
