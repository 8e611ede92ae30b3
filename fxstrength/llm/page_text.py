"""Main text of HTML pages, by a recurrent labeller of blocks.

A page's blocks are read in order by a bidirectional LSTM.  Each block is given
as its tag path (tags, class and id words, hashed), the vectors of its hashed words,
its length and its share of links; the label of a block thus depends on the whole page.
A word's vector says how often menus, adverts, notices, forms, comments, side parts and
footers use it; other words have none.
The text is made of the blocks labelled main, joined by blank lines.

The network is trained when first needed, in numpy, on made-up pages whose main
text is known.  A null or empty page has an empty text; repeated rows stay, each with its text.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache, lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.llm.page_blocks import Block, read_blocks
from fxstrength.llm.page_layouts import MAIN, made_up_page
from fxstrength.llm.page_phrases import COMMON, KINDS
from fxstrength.llm.tables import map_batches
from fxstrength.llm.words import slices

PATH_SIZE = 256
INPUTS = PATH_SIZE + 2 * len(KINDS) + 5
HIDDEN = 20
PAGES, EPOCHS, BATCH = 2000, 8, 24


@lru_cache(1 << 16)
def _path_buckets(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    names = {name for element in path for name in element} | {"in " + path[-1][0]} if path else {"in nothing"}
    return np.array(sorted({crc32(name.encode()) % PATH_SIZE for name in names}))


_WORD = re.compile(r"[^\W\d_]+|©")


def _hash(word: str) -> int:
    return crc32(word.encode("utf-8", "replace"))


@cache
def _word_vectors() -> dict[int, np.ndarray]:
    """By a word's hash, the share of each kind of part among the phrases with it."""
    uses = Counter((_hash(word), k) for k, languages in enumerate(KINDS.values()) for phrases in languages
                   for phrase in phrases for word in set(_WORD.findall(phrase.lower())) - set(COMMON))
    vectors = {word: np.zeros(len(KINDS), np.float32) for word, _ in uses}
    for (word, k), n in uses.items():
        vectors[word][k] = n
    return {word: vector / vector.sum() for word, vector in vectors.items()}


@lru_cache(1 << 16)
def _word_vector(word: str) -> np.ndarray | None:
    return _word_vectors().get(_hash(word))


def describe(block: Block, x: np.ndarray) -> None:
    """Write a block as numbers to ``x``, which holds zeros."""
    x[_path_buckets(block.path)] = 1
    words = _WORD.findall(block.text.lower())
    known = [vector for word in words if (vector := _word_vector(word)) is not None]
    if known:
        said = np.sum(known, axis=0)
        x[PATH_SIZE:-5] = np.concatenate([2 * said / len(words), np.minimum(said, 4) / 4])
    n = len(block.text)
    x[-5:] = np.log1p(n) / 6, n < 25, n > 200, block.linked / n, block.text[-1] in ".!?:"


def padded(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors by place and page, and where there is a block."""
    longest = max(map(len, pages))
    x, there = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages)), np.float32)
    for j, page in enumerate(pages):
        for i, block in enumerate(page):
            describe(block, x[i, j])
        there[:len(page), j] = 1
    return x, there


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x, there, w, u, b):
    """One direction: hidden states, and what its gradient needs."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    fed, states, memory = x @ w + b, [], []
    for t in range(len(x)):
        gates = fed[t] + h @ u
        i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g, on = np.tanh(gates[:, 3 * HIDDEN:]), there[t][:, None]
        new = f * c + i * g
        memory.append((i, f, o, g, c, h, new))
        c = on * new
        h = on * o * np.tanh(new)
        states.append(h)
    return np.stack(states), memory


def _learn_back(x, there, w, u, memory, slopes):
    """Gradients of one direction's weights from those of its hidden states."""
    dh = dc = 0
    fed = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    du = np.zeros_like(u)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, c, before, new = memory[t]
        on, squashed = there[t][:, None], np.tanh(new)
        dh = (slopes[t] + dh) * on
        dn = dh * o * (1 - squashed ** 2) + dc * on
        gates = np.concatenate([dn * g * i * (1 - i), dn * c * f * (1 - f), dh * squashed * o * (1 - o), dn * i * (1 - g ** 2)], axis=1)
        fed[t], dc = gates, dn * f
        du += before.T @ gates
        dh = gates @ u.T
    return x.reshape(-1, x.shape[2]).T @ fed.reshape(-1, 4 * HIDDEN), du, fed.sum((0, 1))


class BlockLabeller:
    """Bidirectional LSTM with one output: is this block main text?"""

    def __init__(self, rng):
        make = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = [make(INPUTS, 4 * HIDDEN), make(HIDDEN, 4 * HIDDEN), make(4 * HIDDEN),
                        make(INPUTS, 4 * HIDDEN), make(HIDDEN, 4 * HIDDEN), make(4 * HIDDEN), make(2 * HIDDEN), make(1)]

    def chances(self, x, there):
        forward, kept = _read(x, there, *self.weights[:3])
        backward, kept_back = _read(x[::-1], there[::-1], *self.weights[3:6])
        both = np.concatenate([forward, backward[::-1]], axis=2)
        return _sigmoid(both @ self.weights[6] + self.weights[7]), both, kept, kept_back

    def gradients(self, x, there, main):
        chance, both, kept, kept_back = self.chances(x, there)
        error = (chance - main) * there / there.sum()
        slopes = error[..., None] * self.weights[6]
        return [*_learn_back(x, there, *self.weights[:2], kept, slopes[..., :HIDDEN]),
                *_learn_back(x[::-1], there[::-1], *self.weights[3:5], kept_back, slopes[::-1, :, HIDDEN:]),
                (both * error[..., None]).sum((0, 1)), error.sum(keepdims=True).reshape(1)]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text; pages of like length are read together."""
        found = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        for at in range(0, len(order), 128):
            own = order[at:at + 128]
            chance = self.chances(*padded([pages[i] for i in own]))[0]
            for j, i in enumerate(own):
                found[i] = chance[:len(pages[i]), j] >= 0.5
        return found


@cache
def trained_labeller(pages: int = PAGES, epochs: int = EPOCHS, seed: int = 5) -> BlockLabeller:
    """A labeller fitted to made-up pages by Adam; the same for the same arguments."""
    rng = np.random.default_rng(seed)
    made = sorted((blocks for _ in range(pages) if (blocks := read_blocks(made_up_page(rng)))), key=len)
    batches = []
    for at in range(0, len(made), BATCH):
        own = made[at:at + BATCH]
        main = np.zeros((len(own[-1]), len(own)), np.float32)
        for j, page in enumerate(own):
            for i, block in enumerate(page):
                main[i, j] = block.text.startswith(MAIN)
                block.text = block.text.removeprefix(MAIN) or "."
        batches.append((*padded(own), main))
    model = BlockLabeller(rng)
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    step = 0
    for epoch in range(epochs):
        for k in rng.permutation(len(batches)):
            step += 1
            for w, m, v, g in zip(model.weights, first, second, model.gradients(*batches[k]), strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g ** 2 - v)
                w -= 0.01 * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``url``, its main ``text`` and its length ``n_chars``."""
    model = model or trained_labeller()

    def rows(batch):
        for part in slices(batch, "html"):
            read = [read_blocks(html or "") for html in part.column("html").to_pylist()]
            texts = ["\n\n".join(b.text for b, main in zip(page, mains, strict=True) if main)
                     for page, mains in zip(read, model.label(read), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    known = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return map_batches(known, rows, "page_id long, url string, text string, n_chars long")
