"""Scores of texts under a hierarchical Pitman-Yor language model.

Every token is a customer of the restaurant of its context, the word before it;
every distinct context has a restaurant of its own, and all share one parent.  A
customer sits down at a table that serves its word, or at a new one, and each
new table sends one customer to the parent.  A new table in the parent always
serves a word not known before, so the parent has one table for each word, and
its mass for new tables is that of unknown words.

Seats are sampled by Gibbs sweeps: the customers of each word in a restaurant
leave and are seated again, given all other seats.  Words and contexts are cut
into blocks by hash, and a task seats the pairs of one block of words and one of
contexts, so that neither a common word nor a common context falls to one task.
After each round the tables are added up for every word and every context, and
each task is told what the others hold of its own.  The probability of a token
is averaged over the samples of the last round.

Texts meet the model in packed chunks: each gets the probabilities of its
distinct pairs of word and context, and only numbers are shuffled.

A null or empty text is its end token alone.  Rows are scored one by one, so
repeated rows get equal scores.  If nothing is learned from, every token is
unknown.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrength.llm.packed import squeeze, unsqueeze
from fxstrength.llm.tables import id_and_text
from fxstrength.llm.words import Words, slices
from fxstrength.session import cut_lineage

STRENGTH = 1.0
SAMPLES = 4
BURN_IN = 3
CHUNK = 1_000_000        # tokens packed together
TASK_TEXT = 8_000_000    # bytes of text whose pairs one modelling task gets
ONE_BY_ONE = 64          # customers of a word that are seated singly; later ones come in groups

_HALF = np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)
_END = np.uint64(0x5851F42D4C957F2D)
_PACKED = "task int, chunk long, a binary, b binary, c binary, d binary"
_FACTS = ("tokens", "words", "tables", "once", "twice", "sent_once", "sent_twice")


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and of its end, and where each text's tokens begin."""
    words = Words(column)
    first = words.first + np.arange(len(column) + 1)
    tokens = np.full(first[-1], _END)
    text = np.repeat(np.arange(len(column)), words.counts())
    tokens[np.arange(len(words.hashes)) + text] = words.hashes
    return tokens, first


@dataclass
class Totals:
    """What all tasks need to know of the whole model."""

    tokens: int = 0
    words: int = 0
    tables: int = 0
    discount: float = 0.5
    parent_discount: float = 0.5


def _steps(values: np.ndarray) -> bytes:
    """Ascending values, packed as the steps between them."""
    return squeeze(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def _climb(packed: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(packed), dtype=np.uint64)


def _rows(rows: list[tuple]) -> pa.Table:
    """Rows of ``_PACKED``."""
    types = [pa.int32(), pa.int64()] + [pa.binary()] * 4
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(zip(("task", "chunk", *"abcd"), types, strict=True))})


def _chunks(docs: DataFrame, side: int, texts: bool) -> DataFrame:
    """Packed chunks of ``docs(doc_id, text, learned)``.

    Either each text's places among the chunk's distinct pairs, or those pairs
    for every task: its words, its contexts, the pairs and how often each is
    learned from, which may be never.
    """

    def run(batches):
        chunk, held, n = TaskContext.get().partitionId() << 32, [], 0

        def flush():
            ids, learned, sizes, tokens = (np.concatenate(x) for x in zip(*held, strict=True))
            names, word = np.unique(tokens, return_inverse=True)
            context = np.roll(word, 1)
            context[np.cumsum(sizes) - sizes] = np.searchsorted(names, _END)
            pairs, place = np.unique(word.astype(np.uint64) << _HALF | context.astype(np.uint64), return_inverse=True)
            block = ((names >> _HALF) * np.uint64(side) >> _HALF).astype(np.int64)
            task = block[pairs >> _HALF] * side + block[pairs & _LOW]
            order = np.argsort(task, kind="stable")
            if texts:
                rank = np.empty(len(order), np.uint64)
                rank[order] = np.arange(len(order), dtype=np.uint64)
                places = rank[place] | np.repeat(np.arange(len(ids), dtype=np.uint64) << _HALF, sizes)
                places.sort()
                return _rows([(0, chunk, squeeze(ids.view(np.uint64)), squeeze(learned), squeeze(sizes), _steps(places))])
            counts = np.bincount(place, np.repeat(learned, sizes), minlength=len(pairs)).astype(np.int64)[order]
            task, pairs = task[order], pairs[order]
            edges = np.append(np.flatnonzero(np.diff(task, prepend=-1)), len(task))
            rows = []
            for a, b in zip(edges, edges[1:], strict=False):
                words, w = np.unique(pairs[a:b] >> _HALF, return_inverse=True)
                contexts, c = np.unique(pairs[a:b] & _LOW, return_inverse=True)
                rows.append((task[a], chunk, _steps(names[words]), _steps(names[contexts]), _steps(w * len(contexts) + c), squeeze(counts[a:b])))
            return _rows(rows)

        for batch in batches:
            for part in slices(batch, "text"):
                tokens, first = text_tokens(part.column("text"))
                ids = part.column("doc_id").fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
                held.append((ids, part.column("learned").to_numpy(zero_copy_only=False), np.diff(first), tokens))
                n += len(tokens)
                if n >= CHUNK:
                    yield from flush().to_batches()
                    chunk, held, n = chunk + 1, [], 0
        if held:
            yield from flush().to_batches()

    return docs.mapInArrow(run, _PACKED)


def _merge(table: pa.Table) -> pa.Table:
    """All pairs of one task with their counts added up, as chunk -1, and the places of each chunk's pairs among them."""
    chunks = table["chunk"].to_pylist()
    words, contexts, pairs = ([_climb(x) for x in table[c].to_pylist()] for c in "abc")
    counts = np.concatenate([unsqueeze(x) for x in table["d"].to_pylist()])
    all_words, word = np.unique(np.concatenate(words), return_inverse=True)
    all_contexts, context = np.unique(np.concatenate(contexts), return_inverse=True)
    codes, w, c = [], 0, 0
    for own_words, own_contexts, own in zip(words, contexts, pairs, strict=True):
        at, beside = np.divmod(own.astype(np.int64), len(own_contexts))
        codes.append(word[w + at] * len(all_contexts) + context[c + beside])
        w, c = w + len(own_words), c + len(own_contexts)
    codes, place = np.unique(np.concatenate(codes), return_inverse=True)
    counts = np.bincount(place, counts, minlength=len(codes)).astype(np.int64)
    task, ends = table["task"][0].as_py(), np.cumsum(list(map(len, pairs)))
    return _rows([(task, -1, _steps(all_words), _steps(all_contexts), _steps(codes), squeeze(counts)),
                  *[(task, k, _steps(own), None, None, None) for k, own in zip(chunks, np.split(place, ends[:-1]), strict=True)]])


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng) -> np.ndarray:
    """Tables that each word's customers in a restaurant take, seated in turn.

    ``new_table`` is the weight of an empty table; a word's tables weigh its
    seated customers less the discount for each.
    """
    tables = np.ones(len(customers))
    at, seated = np.flatnonzero(customers > 1), 1
    while len(at):
        group = 1 if seated < ONE_BY_ONE else seated // 8
        come = np.minimum(group, customers[at] - seated)
        chance = new_table[at] / (new_table[at] + seated - discount * np.minimum(tables[at], seated))
        tables[at] += rng.random(len(at)) < chance if group == 1 else rng.binomial(come, chance)
        seated += group
        at = at[customers[at] > seated]
    return tables


class Seating:
    """The seats of all customers whose word and context fall to one task."""

    def __init__(self, a: bytes, b: bytes, c: bytes, d: bytes, seed: int):
        self.names = _climb(a), _climb(b)
        self.word, self.context = np.divmod(_climb(c).astype(np.int64), len(self.names[1]))
        self.counts = unsqueeze(d).astype(np.int64)
        self.tables = (self.counts > 0).astype(float)
        self.rng = np.random.default_rng(seed)
        self.others = [(np.zeros(len(names)), np.zeros(len(names))) for names in self.names]

    def hear(self, said: pa.Table) -> None:
        """Take in what other tasks hold of this one's words and contexts."""
        for contexts, a, b in zip(*(said[c].to_pylist() for c in ("contexts", "a", "b")), strict=True):
            self.others[contexts] = unsqueeze(a).astype(float), unsqueeze(b).astype(float)

    def total(self, contexts: bool, values: np.ndarray) -> np.ndarray:
        """Sum of customers or tables for each word or context, here and in other tasks."""
        others = self.others[contexts][values is self.tables]
        return others + np.bincount(self.context if contexts else self.word, values, minlength=len(others))

    def parent(self, t: Totals) -> np.ndarray:
        """Probability of each word in the parent."""
        sent = self.total(False, self.tables)
        return np.where(sent > 0, sent - t.parent_discount, STRENGTH + t.parent_discount * t.words) / (STRENGTH + t.tables)

    def back(self, t: Totals) -> np.ndarray:
        """Weight of a new table for each pair."""
        return (STRENGTH + t.discount * self.total(True, self.tables))[self.context] * self.parent(t)[self.word]

    def sweep(self, t: Totals) -> None:
        self.tables = np.where(self.counts > 0, seat(self.counts, self.back(t), t.discount, self.rng), 0.0)

    def chances(self, t: Totals) -> np.ndarray:
        """Probability of each pair's word in its context."""
        return (np.maximum(self.counts - t.discount * self.tables, 0) + self.back(t)) / (STRENGTH + self.total(True, self.counts))[self.context]


def _seating(seats: pa.Table) -> Seating:
    row = seats.slice(seats["chunk"].to_pylist().index(-1), 1)
    return Seating(*(row[c][0].as_py() for c in "abcd"), row["task"][0].as_py())


def _tell(own: Seating, task: int, side: int) -> pa.Table:
    """A task's customers and tables of each word and each context, for the blocks that add them up."""
    told = [[squeeze(np.bincount(at, x, minlength=len(names)).astype(np.int64)) for x in (own.counts, own.tables)]
            for at, names in zip((own.word, own.context), own.names, strict=True)]
    return pa.table({
        "block": pa.array([task // side, side + task % side], pa.int32()), "task": pa.array([task] * 2, pa.int32()),
        "names": [_steps(x) for x in own.names], "a": [x[0] for x in told], "b": [x[1] for x in told],
        "once": pa.array([(own.counts == 1).sum(), 0], pa.int64()), "twice": pa.array([(own.counts == 2).sum(), 0], pa.int64())})


def _add(told: pa.Table, side: int) -> pa.Table:
    """For each task, what the others hold of its words or contexts; the first row has the block's facts."""
    names = [_climb(x) for x in told["names"].to_pylist()]
    values = [[unsqueeze(x).astype(np.int64) for x in told[c].to_pylist()] for c in "ab"]
    distinct, at = np.unique(np.concatenate(names), return_inverse=True)
    customers, tables = (np.bincount(at, np.concatenate(x), minlength=len(distinct)).astype(np.int64) for x in values)
    ends, contexts = np.cumsum(list(map(len, names)))[:-1], told["block"][0].as_py() >= side
    others = [[squeeze(total[place] - own) for place, own in zip(np.split(at, ends), x, strict=True)]
              for total, x in zip((customers, tables), values, strict=True)]
    facts = [0] * len(_FACTS) if contexts else [
        customers.sum(), (customers > 0).sum(), tables.sum(), sum(told["once"].to_pylist()), sum(told["twice"].to_pylist()), (tables == 1).sum(), (tables == 2).sum()]
    rest = [0] * (len(names) - 1)
    return pa.table({"task": told["task"], "contexts": [contexts] * len(names), "a": others[0], "b": others[1],
                     **{name: pa.array([int(x), *rest], pa.int64()) for name, x in zip(_FACTS, facts, strict=True)}})


def _discount(once: float, twice: float) -> float:
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def _round(seats: DataFrame, side: int, said: DataFrame | None = None, totals: Totals | None = None) -> tuple[DataFrame, Totals]:
    """Sweep every task's seats, unless it is the first round, and tell all tasks what the others hold now."""
    seats = seats.where("chunk = -1")
    schema = "block int, task int, names binary, a binary, b binary, once long, twice long"

    def first(batches):
        for batch in batches:
            for i in range(len(batch)):
                own = pa.Table.from_batches([batch.slice(i, 1)])
                yield from _tell(_seating(own), own["task"][0].as_py(), side).to_batches()

    def later(key, own, heard):
        seating = _seating(own)
        seating.hear(heard)
        for _ in range(BURN_IN):
            seating.sweep(totals)
        return _tell(seating, key[0].as_py(), side)

    told = seats.mapInArrow(first, schema) if said is None else seats.groupBy("task").cogroup(said.groupBy("task")).applyInArrow(later, schema)
    said = cut_lineage(told.groupBy("block").applyInArrow(
        lambda table: _add(table, side), "task int, contexts boolean, a binary, b binary, " + ", ".join(f"{x} long" for x in _FACTS)), "totals")
    tokens, words, tables, once, twice, sent_once, sent_twice = (x or 0 for x in said.agg(*[F.sum(x) for x in _FACTS]).first())
    return said.select("task", "contexts", "a", "b"), Totals(tokens, words, tables, _discount(once, twice), _discount(sent_once, sent_twice))


def _answer(key, seats: pa.Table, said: pa.Table, totals: Totals) -> pa.Table:
    """For each chunk's pairs: the log10 probability, and how often the word was learned."""
    own = _seating(seats)
    own.hear(said)
    chances = np.zeros(len(own.counts))
    for i in range(BURN_IN + SAMPLES):
        own.sweep(totals)
        if i >= BURN_IN:
            chances += own.chances(totals) / SAMPLES
    logs, seen = np.log10(chances).astype("<f4"), own.total(False, own.counts).astype(np.int64)[own.word]
    rows = []
    for chunk, packed in zip(seats["chunk"].to_pylist(), seats["a"].to_pylist(), strict=True):
        if chunk >= 0:
            places = _climb(packed)
            rows.append((key[0].as_py(), chunk, logs[places].tobytes(), squeeze(seen[places]), None, None))
    return _rows(rows)


def _score(texts: pa.Table, answers: pa.Table, totals: Totals) -> pa.Table:
    """Scores of one chunk's texts from the answers to its keys."""
    answers = answers.sort_by("task")
    logs = np.concatenate([np.frombuffer(x, "<f4") for x in answers["a"].to_pylist()]).astype(np.float64)
    seen = np.concatenate([unsqueeze(x) for x in answers["b"].to_pylist()]).astype(np.float64)
    ids, learned, sizes, places = (unsqueeze(texts[c][0].as_py()) for c in "abcd")
    places = np.cumsum(places, dtype=np.uint64) & _LOW
    text = np.repeat(np.arange(len(ids)), sizes.astype(np.int64))
    base = np.log10((seen + 0.5) / (totals.tokens + 0.5 * (totals.words + 1)))
    add = lambda values: np.bincount(text, values[places], minlength=len(ids))
    ids = ids.view(np.int64)
    return pa.table({
        "doc_id": pa.array(ids, mask=ids == -(1 << 63)), "held_out": pa.array(learned == 0), "n_tokens": pa.array(sizes.astype(np.int64)),
        "n_known": pa.array(add(seen > 0).astype(np.int64)), "train_tokens": pa.array(np.full(len(ids), totals.tokens)),
        "base_score": pa.array(add(base)), "score": pa.array(add(logs))})


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 1


def score_texts(docs: DataFrame) -> DataFrame:
    """Every document's log10 probability, by what is learned from those not held out.

    ``base_score`` is that of word frequencies alone, with half a count added to
    each; unknown words are one word to both.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    side = math.isqrt(int(size // TASK_TEXT)) + 1  # blocks of words, and of contexts
    docs = id_and_text(docs).withColumn("learned", ~F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
    seats = cut_lineage(_chunks(docs, side, texts=False).groupBy("task").applyInArrow(_merge, _PACKED), "seats")
    said, totals = _round(seats, side)
    said, totals = _round(seats, side, said, totals)
    answers = seats.groupBy("task").cogroup(said.groupBy("task")).applyInArrow(lambda key, a, b: _answer(key, a, b, totals), _PACKED)
    return _chunks(docs, side, texts=True).groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda a, b: _score(a, b, totals),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
