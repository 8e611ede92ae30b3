"""SentencePiece ids of whole texts from a relational lattice, and back.

Texts are cut into units where no piece of the vocabulary reaches across, so a
unit's pieces depend on nothing around it.  Each distinct unit is encoded once:
its substrings of bounded length are exploded and joined to the piece table,
which gives the edges of a lattice; the edges are grouped by unit and folded
with ``aggregate``.

The model is of the BPE kind, whose pieces are the outcome of merges in order
of score, not the path of the best total.  So the fold takes the edges from the
best score down and keeps the open boundaries between pieces as bits of one
number: an edge closes the boundary inside it if it is the only one there.

Texts meet the encoded units in packed chunks; only numbers are shuffled.  A
null or empty text has no ids.  Each row is encoded on its own.
"""

from __future__ import annotations

from heapq import heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrength.llm.packed import squeeze, unsqueeze
from fxstrength.llm.tables import id_and_text, map_batches
from fxstrength.llm.words import slices, span_hashes, text_bytes
from fxstrength.session import cut_lineage

SPACE = chr(0x2581)      # stands for a space in pieces
MAX_BITS = 60            # characters of a unit whose boundaries fit in one number
CHUNK = 1_500_000        # units packed together
TASK_TEXT = 12_000_000   # bytes of text whose units one task answers for


class Pieces:
    """The vocabulary of a SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in ids]
        self.rank = {self.names[i]: (-model.get_score(i), i) for i in ids
                     if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.first_byte = next(i for i in ids if model.is_byte(i))
        self.longest = max(map(len, self.rank))
        self.written = [name.encode() for name in self.names]
        self.written[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]
        # Pairs of ASCII characters between which some piece reaches.
        self.joined = np.zeros((256, 256), bool)
        self.joined[128:] = self.joined[:, 128:] = True
        for name in self.rank:
            codes = [min(ord(c), 128) for c in name.replace(SPACE, " ")]
            self.joined[codes[:-1], codes[1:]] = True

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, i, rank) for name, (rank, i) in self.rank.items()]
        return spark.createDataFrame(rows, "piece string, id int, rank double")

    def text(self, ids: np.ndarray) -> str:
        """What a text's ids stand for."""
        return b"".join([self.written[i] for i in ids.tolist()]).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def encode_units(units: DataFrame, pieces: DataFrame, longest: int, first_byte: int) -> DataFrame:
    """``ids`` of every row of ``units(hash, unit)``; the units are distinct."""
    lattice = units.select("hash", "unit", F.expr(f"""
        explode(flatten(transform(sequence(0, char_length(unit) - 1), i ->
            transform(sequence(1, least({longest}, char_length(unit) - i)), n ->
                named_struct('i', i, 'n', n, 'piece', substring(unit, i + 1, n))))))""").alias("_sub"))
    edges = (lattice.join(F.broadcast(pieces), F.col("_sub.piece") == F.col("piece"), "left")
             .where("id IS NOT NULL OR _sub.n = 1")
             .groupBy("hash", "unit")
             .agg(F.sort_array(F.collect_list(F.struct("rank", F.col("_sub.i").alias("i"), F.col("_sub.n").alias("n"), "id"))).alias("edges")))
    inside = "b & shiftleft(shiftleft(1L, e.n + 1) - 1, e.i)"
    ends = "(shiftleft(1L, e.i) | shiftleft(1L, e.i + e.n))"
    path = edges.withColumn("path", F.expr(f"""
        aggregate(edges, shiftleft(1L, char_length(unit) + 1) - 1,
            (b, e) -> IF(bit_count({inside}) = 3 AND ({inside} & {ends}) = {ends}, b ^ ({inside} ^ {ends}), b),
            b -> array_sort(transform(filter(edges, e -> ({inside}) = {ends}), e -> named_struct('i', e.i, 'id', e.id))))"""))
    as_bytes = f"""transform(sequence(0, length(hex(substring(unit, e.i + 1, 1))) div 2 - 1), k ->
        {first_byte} + CAST(conv(substring(hex(substring(unit, e.i + 1, 1)), 2 * k + 1, 2), 16, 10) AS INT))"""
    return path.select("hash", F.expr(f"flatten(transform(path, e -> IF(e.id IS NULL, {as_bytes}, array(e.id))))").alias("ids"))


def encode_long(unit: str, pieces: Pieces) -> list[int]:
    """Ids of one unit of any length, merged pair by pair: best score first, then from the left."""
    size, known, agenda = len(unit), pieces.rank, []
    end, before = [*range(1, size + 1), 0], list(range(-1, size))  # of the piece that begins at each place

    def offer(left: int, right: int) -> None:
        if left >= 0 and right < size and (name := unit[left:end[right]]) in known:
            heappush(agenda, (known[name][0], left, right, end[right]))

    for i in range(size - 1):
        offer(i, i + 1)
    while agenda:
        _, left, right, stop = heappop(agenda)
        if end[left] == right and end[right] == stop:
            end[left], end[right], before[stop] = stop, 0, left
            offer(before[left], left)
            offer(left, stop)
    ids, i = [], 0
    while i < size:
        name = unit[i:end[i]]
        ids += [known[name][1]] if name in known else [pieces.first_byte + b for b in name.encode()]
        i = end[i]
    return ids


def _units(column: pa.Array, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and ends of all units, and each text's first; texts begin with a space of their own."""
    data, offsets = text_bytes(pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, "")))
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = ~joined[data[:-1], data[1:]] | (data[1:] == 32) & (data[:-1] != 32)
    begins[offsets] = True
    edges = np.flatnonzero(begins)
    return data, edges[:-1], edges[1:], np.searchsorted(edges[:-1], offsets)


def _chunks(docs: DataFrame, want: str, tasks: int, joined: np.ndarray) -> DataFrame:
    """The distinct ``units`` of each chunk as rows, or packed ``requests`` for them, or the ``texts``' places among them."""
    schema = {"units": "hash long, unit string", "requests": "task int, chunk long, hashes binary",
              "texts": "chunk long, ids binary, sizes binary, sums binary, by_count binary, places binary"}[want]
    ranges = np.array([i * (1 << 64) // tasks for i in range(tasks)] + [(1 << 64) - 1], np.uint64)

    def run(batches):
        chunk, held, names, n = TaskContext.get().partitionId() << 32, [], {}, 0

        def flush():
            if want == "units":
                return pa.table({"hash": pa.array(np.array(list(names), np.uint64).view(np.int64)), "unit": pa.array(names.values(), pa.string())})
            ids, sizes, sums, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
            distinct, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            if want == "requests":
                edges = np.searchsorted(distinct, ranges)
                edges[-1] = len(distinct)
                own = np.flatnonzero(np.diff(edges))
                return pa.table({"task": pa.array(own.astype(np.int32)), "chunk": pa.array([chunk] * len(own), pa.int64()), "hashes": pa.array(
                    [squeeze(np.diff(distinct[edges[t]:edges[t + 1]], prepend=np.uint64(0))) for t in own], pa.binary())})
            by_count = np.argsort(-counts, kind="stable")  # frequent units get small numbers
            number = np.empty_like(by_count)
            number[by_count] = np.arange(len(by_count))
            packed = (ids.view(np.uint64), sizes, sums, by_count, number[inverse])
            return pa.table({"chunk": [chunk], **{c: [squeeze(x)] for c, x in zip(("ids", "sizes", "sums", "by_count", "places"), packed, strict=True)}})

        for batch in batches:
            for part in slices(batch, "text"):
                data, starts, ends, first = _units(part.column("text"), joined)
                hashes = span_hashes(data, starts, ends)
                if want == "units":
                    distinct, at = np.unique(hashes, return_index=True)
                    buffer = data.tobytes()
                    names.update((h, buffer[starts[i]:ends[i]].decode().replace(" ", SPACE)) for h, i in zip(distinct.tolist(), at, strict=True) if h not in names)
                else:
                    sums = [crc32(x.encode()) for x in part.column("text").to_pylist()] if want == "texts" else []
                    held.append((part.column("doc_id").fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), np.diff(first), np.array(sums, np.uint64), hashes))
                n += len(hashes)
                if n >= CHUNK * (3 if want == "units" else 1):  # names alone take less room
                    yield from flush().to_batches()
                    chunk, held, names, n = chunk + 1, [], {}, 0
        if n or held:
            yield from flush().to_batches()

    return docs.mapInArrow(run, schema)


def _answer(asked: pa.Table, units: pa.Table) -> pa.Table:
    """Ids of each chunk's units, one unit behind another, and how many each has."""
    order = np.argsort(units["hash"].to_numpy().view(np.uint64))
    known = units["hash"].to_numpy().view(np.uint64)[order]
    lists = units["ids"].combine_chunks().take(pa.array(order)) if len(units) else pa.array([], pa.list_(pa.int32()))
    out = []
    for packed in asked["hashes"].to_pylist():
        own = lists.take(pa.array(np.searchsorted(known, np.cumsum(unsqueeze(packed)))))
        out.append((squeeze(own.flatten().to_numpy()), squeeze(pc.list_value_length(own).to_numpy())))
    return pa.table({"task": asked["task"], "chunk": asked["chunk"], "ids": pa.array([x[0] for x in out], pa.binary()), "sizes": pa.array([x[1] for x in out], pa.binary())})


def _assemble(texts: pa.Table, answers: pa.Table, pieces: Pieces) -> pa.Table:
    """Ids of one chunk's texts, and whether they decode to the same text."""
    answers = answers.sort_by("task")
    flat, sizes = (np.concatenate([np.zeros(0, np.uint64), *map(unsqueeze, answers[c].to_pylist())]).astype(np.int64) for c in ("ids", "sizes"))
    doc, counts, sums, by_count, places = (unsqueeze(texts[c][0].as_py()).astype(np.int64) for c in ("ids", "sizes", "sums", "by_count", "places"))
    units = by_count[places]
    own, before = sizes[units], (np.cumsum(sizes) - sizes)[units]
    total = np.concatenate([[0], np.cumsum(own)])
    ids = flat[np.arange(total[-1]) + np.repeat(before - total[:-1], own)].astype(np.int32)
    offsets = total[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
    same = [crc32(pieces.text(ids[a:b]).encode()) == s for a, b, s in zip(offsets, offsets[1:], sums, strict=False)]
    return pa.table({"doc_id": pa.array(doc, mask=doc == -(1 << 63)), "n_pieces": pa.array(np.diff(offsets).astype(np.int64)),
                     "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), "round_trip": pa.array(same, pa.bool_())})


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Every document's ``ids``, their number, and whether decoding them gives the text back."""
    spark, pieces = docs.sparkSession, Pieces(model_path)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(size // TASK_TEXT) + 1
    docs = id_and_text(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Few bytes, but much work each: spread over a fixed number of tasks.
    units = _chunks(docs, "units", tasks, pieces.joined).repartition(2 * tasks, "hash").dropDuplicates(["hash", "unit"])
    units = cut_lineage(units, "distinct-units").repartition(2 * tasks, "hash")
    # Pieces of spaces alone share one score, so their merges have no fixed order.
    plain = (F.char_length("unit") <= MAX_BITS) & ~F.startswith("unit", F.lit(3 * SPACE))
    short = encode_units(units.where(plain), pieces.table(spark), pieces.longest, pieces.first_byte)

    def longer(batch):
        yield pa.RecordBatch.from_arrays([batch.column("hash"), pa.array([encode_long(u, pieces) for u in batch.column("unit").to_pylist()], pa.list_(pa.int32()))], ["hash", "ids"])

    encoded = short.unionByName(map_batches(units.where(~plain), longer, "hash long, ids array<int>"))
    # The unsigned hash, in as many equal ranges as there are tasks.
    share = (F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53)) * tasks)
    encoded = cut_lineage(encoded.withColumn("task", F.least(share.cast("int"), F.lit(tasks - 1))), "encoded-units")
    answers = _chunks(docs, "requests", tasks, pieces.joined).groupBy("task").cogroup(encoded.groupBy("task")).applyInArrow(
        _answer, "task int, chunk long, ids binary, sizes binary")
    return _chunks(docs, "texts", tasks, pieces.joined).groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda a, b: _assemble(a, b, pieces), "doc_id long, n_pieces long, ids array<int>, round_trip boolean")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """The ``text`` that every row's ``ids`` stand for, with its ``doc_id``."""
    pieces = Pieces(model_path)

    def rows(batch):
        texts = [pieces.text(np.array(ids or [], np.int64)) for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return map_batches(encoded.select("doc_id", "ids"), rows, "doc_id long, text string")
