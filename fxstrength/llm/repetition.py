"""Quality rules from how much of a text repeats itself.

Rolling hashes of word n-grams of several lengths find every n-gram that a text
holds more than once; the characters under the later occurrences, and those in
lines that equal an earlier line, are measured against all characters in words.
A text that repeats too much of itself is rejected.

A null or empty text has no words and is rejected as too short.  Each row is
judged on its own, so repeated rows get equal results, and every other column
is ignored by ``measure`` and kept by ``keep_good``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fxstrength.llm.tables import id_and_text, map_batches
from fxstrength.llm.words import Words, mix, slices, span_hashes

MIN_WORDS = 50
MAX_REPEAT_WORDS = 0.5
WINDOW = 3

# Largest share of a text's word characters that may lie in repeats of n-grams
# of each length, and in repeated lines.  A short clean text with its heading
# given twice reaches about a fifth.
MAX_REPEATED = {5: 0.35, 6: 0.34, 7: 0.33, 8: 0.32, 9: 0.31, 10: 0.30}
MAX_REPEATED_LINES = 0.30

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, repeated_share double, repeated_line_share double")

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur at least twice, and which repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Words that lie in one of the n-word windows beginning at ``starts``."""
    edges = np.bincount(starts, minlength=size + n + 1) - np.bincount(starts + n, minlength=size + n + 1)
    return np.cumsum(edges)[:size] > 0


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts and verdict of every text in a column, by name."""
    words = Words(column, lower=False)
    data, size = words.data, len(words.hashes)
    n_words = words.counts()
    text_of = np.repeat(np.arange(len(column)), n_words)
    last = np.repeat(words.first[1:], n_words)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[words.first])

    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[words.ends] - points[words.starts]
    word_chars = per_text(chars)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    total = np.maximum(word_chars, 1)

    rolling, among = mix(text_of.astype(np.uint64) + np.uint64(1)), np.arange(size)
    share = np.zeros(len(column))
    too_much = np.zeros(len(column), bool)
    repeat_words = np.zeros(len(column), np.int64)
    for n in range(1, max(MAX_REPEATED) + 1):
        among = among[among + n <= last[among]]
        rolling[among] = rolling[among] * _STEP + words.hashes[among + n - 1]
        if n != WINDOW and n not in MAX_REPEATED:
            continue
        twice, later = _occurrences(mix(rolling[among]))
        if n == WINDOW:
            repeat_words = per_text(_covered(among[twice], n, size))
        if n in MAX_REPEATED:
            part = per_text(chars * _covered(among[later], n, size)) / total
            share = np.maximum(share, part)
            too_much |= part > MAX_REPEATED[n]
        among = among[twice]  # a longer n-gram repeats only where this one does

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([words.offsets[1:], breaks]))
    low, high = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    filled = high > low
    starts, ends, low, high = (x[filled] for x in (starts, ends, low, high))
    line_text = text_of[low]
    later = _occurrences(mix(span_hashes(data, starts, ends) + mix(line_text.astype(np.uint64))))[1]
    dup_lines = np.bincount(line_text[later], minlength=len(column))
    char_sums = np.concatenate([[0], np.cumsum(chars)])
    line_chars = char_sums[high] - char_sums[low]
    line_share = np.bincount(line_text[later], line_chars[later], minlength=len(column)) / total

    base_failed = (n_words < MIN_WORDS) | (repeat_words > MAX_REPEAT_WORDS * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
        "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "base_failed": base_failed,
        "kept": ~(base_failed | too_much | (line_share > MAX_REPEATED_LINES)),
        "repeated_share": share, "repeated_line_share": line_share,
    }


def measure(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, the two shares and the verdict ``kept``."""

    def rows(batch):
        for part in slices(batch, "text"):
            found = measures(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return map_batches(id_and_text(docs), rows, SCHEMA)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""

    def rows(batch):
        for part in slices(batch, "text"):
            yield part.filter(pa.array(measures(part.column("text"))["kept"]))

    return map_batches(docs, rows, docs.schema)
