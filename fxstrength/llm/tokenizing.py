"""Token ids of whole texts from a tokenizer file, each distinct word encoded once.

Byte-level tokenizer files split a text into runs of letters, digits and signs
before they look up pieces, so its ids are those of its runs in turn.
``TextTokenizer`` cuts a column at places where such runs always end, hashes
the spans in numpy, looks them up among those this Python worker has met, and
encodes only new ones.  Texts that hold a special token, or white space beyond
ASCII where white space counts, go to the library whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fxstrength.llm.words import Words, span_hashes

MAX_KNOWN = 2_000_000  # beyond this many spans, a worker's memory of them starts again
UNICODE_SPACE = "[" + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]"

_codes = np.arange(256)
_LETTER = ((_codes | 32) >= 97) & ((_codes | 32) <= 122) & (_codes < 128)
_SIGN = (_codes > 32) & (_codes < 127) & ~_LETTER & ~((_codes >= 48) & (_codes <= 57))
_SIGN_BEFORE_LETTER = _SIGN & (_codes != ord("'"))  # an apostrophe may begin 's or 't

# Byte-level vocabularies write printable bytes as themselves, others as signs from U+0100 on.
_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _printable)}
_loaded = {}


class TextTokenizer:
    """A byte-level tokenizer file and the ids of the spans met so far, by hash.

    ``spaces``: whether the vocabulary has white space; otherwise it is dropped.
    """

    def __init__(self, path: str, spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library, self.spaces = Tokenizer.from_file(path), spaces
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.begins, self.n = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), 0
        self.ids, self.n_ids = np.zeros(1 << 18, np.uint32), 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of short texts; a run of letters goes straight to the vocabulary."""
        normal, pieces = self.library.normalizer, self.library.model.tokenize
        found, rest = [], []
        for text in texts:
            plain = text.isascii()  # and in lower case already, where that is the normal form
            run = text if plain or not normal else normal.normalize_str(text)
            if run.isalpha():
                found.append([t.id for t in pieces(run if plain else run.encode().decode("latin-1").translate(_BYTE_SIGNS))])
            elif self.spaces and run[:1] == " " and run[1:].isalpha():
                found.append([t.id for t in pieces(run.encode().decode("latin-1").translate(_BYTE_SIGNS))])
            else:
                rest.append(len(found))
                found.append(None)
        for i, ids in zip(rest, self.encode_whole([texts[i] for i in rest]), strict=True):
            found[i] = ids
        return found

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each span's entry in ``sizes`` and ``begins``; new spans are encoded."""
        if self.n > MAX_KNOWN:
            self.forget()
        distinct, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        found = np.append(self.known, np.uint64(0))[at] == distinct
        found[at == len(self.known)] = False
        new = np.flatnonzero(~found)
        if len(new):
            buffer = data.tobytes()
            ids = self.encode([buffer[starts[i]:ends[i]].decode() for i in first[new]])
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((x for span in ids for x in span), np.uint32, int(sizes.sum()))
            while self.n + len(new) > len(self.sizes):
                self.sizes, self.begins = (np.concatenate([x, np.zeros_like(x)]) for x in (self.sizes, self.begins))
            while self.n_ids + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            entries = np.arange(self.n, self.n + len(new))
            self.sizes[entries] = sizes
            self.begins[entries] = self.n_ids + np.cumsum(sizes) - sizes
            self.ids[self.n_ids:self.n_ids + len(flat)] = flat
            self.n, self.n_ids = self.n + len(new), self.n_ids + len(flat)
            self.known = np.insert(self.known, at[new], distinct[new])
            self.entry = np.insert(self.entry, at[new], entries)
            at = np.searchsorted(self.known, distinct)
        return self.entry[at][inverse]

    def spans(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the texts, and start, end and text of every span that is encoded alone."""
        words = Words(column, lower=not self.spaces)
        data, offsets = words.data, words.offsets
        cuts = 1 + np.flatnonzero((_LETTER[data[:-1]] & _SIGN[data[1:]]) | (_SIGN_BEFORE_LETTER[data[:-1]] & _LETTER[data[1:]]))
        starts, ends = (np.bincount(np.concatenate([x, cuts]), minlength=1).nonzero()[0] for x in (words.starts, words.ends))
        if self.spaces:
            # One space goes with the word behind it.  Of the white space before
            # that, or before a word behind another sign, all but the last sign
            # is one span; at the end of a text all of it is.
            texts = np.arange(len(column))
            begin = np.concatenate([words.starts, offsets[1:]])
            text = np.concatenate([np.repeat(texts, words.counts()), texts])
            order = np.lexsort((begin, text, np.concatenate([np.zeros(len(words.starts)), np.ones(len(column))])))
            order = order[np.argsort(text[order], kind="stable")]
            begin, text = begin[order], text[order]
            at_end = order >= len(words.starts)
            behind = np.empty_like(begin)  # where the white space before each begins
            behind[~at_end] = np.concatenate([[0], words.ends[:-1]])[:len(words.starts)] if len(words.starts) else 0
            behind[at_end] = np.where(words.counts() > 0, np.append(words.ends, 0)[words.first[1:] - 1], offsets[:-1])
            behind = np.maximum(behind, offsets[:-1][text])
            gap = begin - behind
            last = ~at_end & (gap > 0)
            joined = last & (np.append(data, 0)[begin - 1] == 32)
            starts[np.searchsorted(starts, begin[joined])] -= 1
            run_end = np.where(last, begin - 1, begin)
            runs = run_end > behind
            single = last & ~joined
            starts = np.concatenate([starts, behind[runs], begin[single] - 1])
            ends = np.concatenate([ends, run_end[runs], begin[single]])
        order = np.argsort(starts, kind="stable") if self.spaces else slice(None)
        starts, ends = starts[order], ends[order]
        return data, starts, ends, np.searchsorted(offsets[1:], starts, side="right")

    def whole(self, column: pa.Array) -> np.ndarray:
        """Texts that only the library may divide."""
        found = np.zeros(len(column), bool)
        for token in self.special:
            found |= pc.match_substring(column, token).fill_null(False).to_numpy(zero_copy_only=False)
        if self.spaces:
            found |= pc.match_substring_regex(column, UNICODE_SPACE).fill_null(False).to_numpy(zero_copy_only=False)
        return found

    def counts(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of every text."""
        data, starts, ends, text = self.spans(column)
        entries = self.find(data, starts, ends)
        counts = np.bincount(text, self.sizes[entries], minlength=len(column)).astype(np.int64)
        whole = np.flatnonzero(self.whole(column))
        counts[whole] = [len(x) for x in self.encode_whole(column.take(pa.array(whole)).to_pylist())]
        return counts

    def token_ids(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one behind another, each closed by ``end_id``, and the texts' offsets."""
        data, starts, ends, text = self.spans(column)
        entries = self.find(data, starts, ends)
        whole = np.flatnonzero(self.whole(column))
        if len(whole):
            apart = dict(zip(whole, self.encode_whole(column.take(pa.array(whole)).to_pylist()), strict=True))
            entries, text = entries[~np.isin(text, whole)], text[~np.isin(text, whole)]
        sizes = self.sizes[entries]
        per_text = np.bincount(text, sizes, minlength=len(column)).astype(np.int64) + 1
        for i in whole:
            per_text[i] += len(apart[i])
        offsets = np.concatenate([[0], np.cumsum(per_text)])
        ids = np.full(offsets[-1], end_id, np.uint32)
        before = np.cumsum(sizes) - sizes
        in_text = np.cumsum(np.bincount(text, sizes, minlength=len(column)).astype(np.int64))
        shift = offsets[:-1] - np.concatenate([[0], in_text[:-1]])
        steps = np.arange(int(sizes.sum()))
        ids[steps + np.repeat(shift[text], sizes)] = self.ids[steps + np.repeat(self.begins[entries] - before, sizes)]
        for i in whole:
            ids[offsets[i]:offsets[i + 1] - 1] = apart[i]
        return ids, offsets


def tokenizer(path: str, spaces: bool) -> TextTokenizer:
    """This Python worker's tokenizer for a file, loaded at its first use."""
    if (path, spaces) not in _loaded:
        _loaded[path, spaces] = TextTokenizer(path, spaces)
    return _loaded[path, spaces]
