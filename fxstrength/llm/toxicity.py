"""Toxicity as a severity grade, by cumulative-link ordinal regression.

A text's features are its distinct words and word beginnings, hashed.  The
model gives the text one score, the sum of its features' weights, and compares
it with ordered thresholds: P(grade > k) = sigmoid(score - threshold k), with
the same weights at every threshold.  The expected severity is the sum of those
probabilities; a text is toxic from half a grade on.

The labels say only toxic or not.  Grade 0 is a text labelled clean; toxic ones
are graded 1 or 2 by whether they hold fewer or more of the features that mark
toxic texts than their median does.

The model is fitted on at most ``max_labelled`` labelled texts, those whose ids
hash lowest; every text is scored.  A null or empty text scores as one without
features.  Without both clean and toxic labels nothing can be learned, and every
text gets severity 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.llm.tables import id_and_text, map_batches
from fxstrength.llm.words import SPACES, Words, mix, slices, span_hashes
from fxstrength.session import cut_lineage

MAX_LABELLED = 8_000
TOXIC_FROM = 0.5
HASH_BITS = 50          # of a feature; the other 14 number the texts of a slice
BEGINNINGS = (4, 5, 6)  # bytes of a word that are features besides the word
MIN_TEXTS = 4           # a feature marks toxic texts if it is in so many of them
MIN_ODDS = 20.0         # and there so many times as likely as in clean ones

_LOW = np.uint64((1 << HASH_BITS) - 1)
_SHIFT = np.uint64(HASH_BITS)
_APART = SPACES.copy()
_APART[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of all texts, text by text, and where each text's begin; at most 16384 texts."""
    words = Words(column, separators=_APART)
    text = np.repeat(np.arange(len(column)), words.counts())
    sizes = words.ends - words.starts
    found, owner = [words.hashes], [text]
    for n in BEGINNINGS:
        longer = sizes > n
        starts = words.starts[longer]
        found.append(mix(span_hashes(words.data, starts, starts + n) + np.uint64(n)))
        owner.append(text[longer])
    keys = (np.concatenate(owner).astype(np.uint64) << _SHIFT) | (np.concatenate(found) & _LOW)
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]
    return (keys & _LOW).astype(np.int64), np.searchsorted(keys >> _SHIFT, np.arange(len(column) + 1, dtype=np.uint64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Weights of the chosen features, in order of their hashes, and the ordered thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, column: pa.Array) -> np.ndarray:
        """Expected severity of every text."""
        found, first = features(column)
        if not len(self.features):
            return np.zeros(len(column))
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        weights = np.where(self.features[at] == found, self.weights[at], 0.0)
        scores = np.diff(np.concatenate([[0], np.cumsum(weights)])[first])
        return _sigmoid(scores[:, None] - self.thresholds).sum(axis=1)


def fit(texts: list[np.ndarray], toxic: np.ndarray, steps: int = 400, rate: float = 0.3, decay: float = 1e-3) -> SeverityModel:
    """Fit weights and thresholds to labelled texts, given as arrays of their features."""
    nothing = SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(2))
    n_toxic = int(toxic.sum())
    if n_toxic == 0 or n_toxic == len(toxic):
        return nothing
    owner, flat = np.repeat(np.arange(len(texts)), list(map(len, texts))), np.concatenate(texts)
    of_toxic = toxic[owner]
    names, at = np.unique(flat, return_inverse=True)
    inside = np.bincount(at[of_toxic], minlength=len(names))
    outside = np.bincount(at[~of_toxic], minlength=len(names))
    odds = (inside + 0.5) / (n_toxic + 1) / ((outside + 0.5) / (len(toxic) - n_toxic + 1))
    chosen = (inside >= MIN_TEXTS) & (odds >= MIN_ODDS)
    if not chosen.any():
        return nothing
    column = np.cumsum(chosen) - 1
    used = chosen[at]
    owner, at, size = owner[used], column[at[used]], int(chosen.sum())
    marks = np.bincount(owner, minlength=len(texts))
    grade = toxic * (1 + (marks > np.median(marks[toxic])))
    above = grade[:, None] > np.arange(2)
    balance = np.where(toxic, len(toxic) / n_toxic, len(toxic) / (len(toxic) - n_toxic)) / 2

    weights, first, gap = np.full(size, 0.5), 1.0, 1.0  # thresholds: first, first + exp(gap)
    squares = np.zeros(size + 2)
    for _ in range(steps):
        thresholds = np.array([first, first + np.exp(gap)])
        scores = np.bincount(owner, weights[at], minlength=len(texts))
        # Likelihood of the grade: the difference of two cumulative probabilities.
        over = _sigmoid(scores[:, None] - thresholds)
        edges = np.column_stack([np.ones(len(texts)), over, np.zeros(len(texts))])
        rows = np.arange(len(texts))
        likely = np.maximum(edges[rows, grade] - edges[rows, grade + 1], 1e-12)
        slopes = over * (1 - over) * np.where(above, -1, 0)
        slopes[rows[grade < 2], grade[grade < 2]] = (over * (1 - over))[rows[grade < 2], grade[grade < 2]]
        lowest = (grade[:, None] - 1 == np.arange(2)) | (grade[:, None] == np.arange(2))
        slopes = np.where(lowest, slopes, 0) * (balance / likely)[:, None] / len(texts)
        change = np.concatenate([
            np.bincount(at, slopes.sum(axis=1)[owner], minlength=size) + decay * weights / size,
            [-slopes.sum(), -slopes[:, 1].sum() * np.exp(gap)]])
        squares += change ** 2
        step = rate * change / np.sqrt(squares + 1e-12)
        weights, first, gap = weights - step[:-2], first - step[-2], gap - step[-1]
    return SeverityModel(names[chosen], weights, np.array([first, first + np.exp(gap)]))


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Fit the model on a bounded sample of the labelled documents."""
    known = (labels.select(F.col("doc_id").cast("long").alias("_id"), (F.col("toxic") == 1).alias("_toxic")).dropna()
             .orderBy(F.xxhash64("_id"), "_toxic").limit(max_labelled))
    texts = id_and_text(docs).join(F.broadcast(known), F.col("doc_id") == F.col("_id")).select("text", "_toxic")

    def rows(batch):
        for part in slices(batch, "text"):
            found, first = features(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("_toxic"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(found))], ["toxic", "found"])

    sample = cut_lineage(map_batches(texts, rows, "toxic boolean, found array<long>")
                         .withColumn("text", F.monotonically_increasing_id()), "labelled-features")
    n_toxic, n_clean = sample.select(F.count(F.when(F.col("toxic"), 1)), F.count(F.when(~F.col("toxic"), 1))).first()
    # Only the features that mark toxic texts reach the driver, a few for each text.
    single = sample.select("text", "toxic", F.explode("found").alias("feature"))
    inside, outside = (F.count(F.when(F.col("toxic") == toxic, 1)) for toxic in (True, False))
    marking = single.groupBy("feature").agg(inside.alias("inside"), outside.alias("outside")).where(
        (F.col("inside") >= MIN_TEXTS) & ((F.col("inside") + 0.5) / (n_toxic + 1) / ((F.col("outside") + 0.5) / (n_clean + 1)) >= MIN_ODDS))
    found = single.join(marking, "feature", "left_semi").groupBy("text").agg(F.sort_array(F.collect_list("feature")).alias("marks"))
    marked = sample.select("text", "toxic").join(found, "text", "left").orderBy("text").select("toxic", "marks").collect()
    return fit([np.array(r.marks or [], np.int64) for r in marked], np.array([r.toxic for r in marked], bool))


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per document: its expected severity and whether it is toxic."""

    def rows(batch):
        for part in slices(batch, "text"):
            grade = model.expected(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(grade), pa.array(grade >= TOXIC_FROM)], ["doc_id", "severity", "toxic"])

    return map_batches(id_and_text(docs), rows, "doc_id long, severity double, toxic boolean")


def keep_civil(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns."""

    def rows(batch):
        for part in slices(batch, "text"):
            yield part.filter(pa.array(model.expected(part.column("text")) < TOXIC_FROM))

    return map_batches(docs, rows, docs.schema)
