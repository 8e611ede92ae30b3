"""Packing documents into sequences of a fixed number of tokens.

Documents are tokenized, closed by an end id and, where longer than a sequence,
cut into full pieces and a rest.  Pieces are dealt at random into groups of a
bounded size, and each group packs its own by the sum-of-squares rule: a piece
goes where, afterwards, the squared numbers of open sequences with each
remaining room add up to the least.  That keeps rooms of many sizes at hand, so
nearly every sequence ends full.

A null or empty text is its end id alone.  Each row is a document: repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.llm.tables import id_and_text, map_batches
from fxstrength.llm.tokenizing import tokenizer
from fxstrength.llm.words import slices
from fxstrength.session import cut_lineage

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECES_PER_GROUP = 40_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every document's pieces of at most ``size`` tokens."""

    def rows(batch):
        for part in slices(batch, "text", 1 << 20):
            ids, offsets = tokenizer(tokenizer_path, spaces=False).token_ids(part.column("text"), end_id)
            counts = -(-np.diff(offsets) // size)
            doc = np.repeat(np.arange(len(part)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = offsets[doc] + piece * size
            end = np.minimum(begin + size, offsets[doc + 1])
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(begin, end, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * size),
                 pa.array(end - begin), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(id_and_text(docs), rows, PIECES)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and place in it for every length, the longest placed first."""
    open_with = [[] for _ in range(size + 1)]  # sequences by the room they have left
    count = np.zeros(size + 1)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        rooms = need + np.flatnonzero(count[need:])
        # Half the change of the sum when a sequence moves from room r to r - need.
        change = count[rooms - need] - count[rooms] + 1
        change[rooms == need] = -count[need] + 0.5
        best = int(np.argmin(change)) if len(rooms) else -1
        # Opening a sequence counts like any move, but a short piece does so only where none has room.
        if best >= 0 and (need < size // 2 or change[best] <= count[size - need] + 0.5):
            room = int(rooms[best])
            where = open_with[room].pop()
            count[room] -= 1
        else:
            room, where, used = size, used, used + 1
        sequence[i], offset[i] = where, size - room
        if room > need:
            open_with[room - need].append(where)
            count[room - need] += 1
    return sequence, offset


def pack(found: DataFrame, size: int = SEQUENCE_TOKENS, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """``found`` pieces with the sequence each goes to and its place there."""
    groups = max(1, -(-found.count() // per_group))

    def group(key, rows):
        rows = rows.drop_columns("_group").sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), size)
        return rows.append_column("sequence_id", pa.array(sequence * groups + key[0].as_py())).append_column("offset", pa.array(offset))

    dealt = found.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(group, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of all ``docs`` with their sequences; ids are computed once and written."""
    return pack(cut_lineage(pieces(docs, tokenizer_path), "token-pieces"))
