"""Tokenize whole texts by looking up their pieces, each of which the tokenizer library encodes once.

A piece is a stretch of text over whose ends the tokenizer never merges, so a text's ids are those
of its pieces in order. Workers keep what they have encoded in a bounded cache.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from paysentry.llm.text import NOT_SPACE, Texts

#: Pieces, and token ids of pieces, that a worker remembers; beyond either it starts anew, which costs time only.
CACHE_PIECES = 1_500_000
CACHE_IDS = 32_000_000

#: UTF-8 bytes of the white space beyond ASCII: two-byte and three-byte characters.
_WIDE_SPACES = np.array(
    [0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Pieces for tokenizers that drop white space: what lies between ASCII white space."""
    return texts.spans(NOT_SPACE)


def spaced_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Pieces for byte-level tokenizers, which join white space to what follows: a run of it and the next word.

    No cut is made behind a control character or a space beyond ASCII, as a run of white space may go on there.
    """
    data, space = texts.data, ~NOT_SPACE[texts.data]
    cut = np.flatnonzero(space[1:] & (data[:-1] > 0x20)) + 1
    wide = cut[data[cut - 1] >= 0x80]
    two = data[wide - 1].astype(np.int64) | data[wide - 2].astype(np.int64) << 8
    three = two | np.where(wide > 2, data[wide - 3], 0).astype(np.int64) << 16
    starts = np.union1d(np.setdiff1d(cut, wide[np.isin(two, _WIDE_SPACES) | np.isin(three, _WIDE_SPACES)], True),
                        texts.offsets[:-1][np.diff(texts.offsets) > 0])
    return starts, np.append(starts[1:], len(data)) if len(starts) else starts


def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, run on one thread, as Spark's tasks already share the cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class PieceTable:
    """Arrays of fixed-width values by 64-bit piece hash."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self.keys, self.values = keys, list(values)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its place in the table, and whether it is there."""
        at = np.searchsorted(self.keys, keys)
        near = np.minimum(at, max(len(self.keys) - 1, 0))
        return near, self.keys[near] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def add(self, keys: np.ndarray, *values: np.ndarray) -> None:
        """Insert sorted keys that the table lacks."""
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.values = [np.insert(old, at, new) for old, new in zip(self.values, values)]


class Tokenizer:
    """Token counts and ids of texts through a cache of encoded pieces."""

    def __init__(self, path: str, pieces: Callable[[Texts], tuple[np.ndarray, np.ndarray]]):
        self.library, self.pieces = load_tokenizer(path), pieces
        self.clear()

    def clear(self) -> None:
        self.cache = PieceTable(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.flat, self.used = np.zeros(1 << 20, np.uint16), 0

    def encode(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list:
        raw = texts.data.tobytes()
        strings = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts.tolist(), ends.tolist())]
        return self.library.encode_batch_fast(strings, add_special_tokens=False)

    def lookup(self, texts: Texts, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               with_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each piece, and where its ids begin in ``flat`` (if asked for)."""
        if len(self.cache.keys) > CACHE_PIECES or self.used > CACHE_IDS:
            self.clear()
        unique, first, back = np.unique(keys, return_index=True, return_inverse=True)
        _, known = self.cache.find(unique)
        new = first[~known]
        found = self.encode(texts, starts[new], ends[new])
        size = np.fromiter(map(len, found), np.int64, len(found))
        begin = np.cumsum(size) - size + self.used
        if with_ids and len(found):
            ids = np.concatenate([x.ids for x in found]).astype(np.uint16 if self.library.get_vocab_size() <= 1 << 16 else np.uint32)
            if self.used + len(ids) > len(self.flat) or self.flat.dtype != ids.dtype:
                self.flat = np.concatenate([self.flat[:self.used].astype(ids.dtype), np.zeros(self.used + 2 * len(ids), ids.dtype)])
            self.flat[self.used:self.used + len(ids)] = ids
            self.used += len(ids)
        self.cache.add(unique[~known], size, begin)
        at = self.cache.find(unique)[0]
        return self.cache.values[0][at][back], self.cache.values[1][at][back]

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids before each text."""
        starts, ends = self.pieces(texts)
        size, begin = self.lookup(texts, texts.hashes(starts, ends), starts, ends, True)
        total = np.concatenate(([0], np.cumsum(size)))
        return self.flat[np.repeat(begin - total[:-1], size) + np.arange(total[-1])], total[texts.bounds(starts)]


_tokenizers: dict[tuple, Tokenizer] = {}


def worker_tokenizer(path: str, pieces: Callable) -> Tokenizer:
    """This worker's tokenizer for a file, with all that it has encoded in earlier tasks."""
    key = (path, pieces.__name__)
    if key not in _tokenizers:
        _tokenizers[key] = Tokenizer(path, pieces)
    return _tokenizers[key]
