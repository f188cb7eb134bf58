"""Words, hashes and offsets of whole texts as numpy arrays, for functions that run on Arrow batches.

Texts are handled as the UTF-8 bytes that Arrow already holds, many documents at a time. A table
of 256 flags says which bytes belong to a word; bytes of multi-byte characters are always word bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Text bytes that are turned into arrays at a time, which bounds a task's memory (one longer text goes alone).
CHUNK_BYTES = 4 << 20
#: Bytes of text whose running hash is held at a time.
_BLOCK = 1 << 17

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_SHINGLE_CODES = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def byte_table(is_member: Callable[[int], bool]) -> np.ndarray:
    return np.array([is_member(b) for b in range(256)])


#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: ASCII letters and digits and every character beyond ASCII.
LETTER_OR_DIGIT = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
#: ASCII letters and every character beyond ASCII.
LETTER = byte_table(lambda b: b >= 0x80 or chr(b).isalpha())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """The texts of one chunk: ``data`` holds their bytes, ``offsets`` where each begins and the last ends."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8).copy()
        first = int(self.offsets[0])
        self.data = np.frombuffer(data, np.uint8, int(self.offsets[-1]) - first, first) if data else np.zeros(0, np.uint8)
        self.offsets -= first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of member bytes; no run goes on into the next text."""
        inside = members[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = np.flatnonzero(np.diff(self.offsets))
        first[self.offsets[full]] = inside[self.offsets[full]]
        last[self.offsets[full + 1] - 1] = inside[self.offsets[full + 1] - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def bounds(self, starts: np.ndarray) -> np.ndarray:
        """For spans that begin at ``starts``: the number of spans before each text, and of all."""
        return np.searchsorted(starts, self.offsets)

    def code_points(self) -> np.ndarray:
        """For each byte position (and the end), the number of characters that begin before it."""
        return np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each span's bytes, with A-Z taken as a-z if ``lower``.

        Spans must be sorted by start and by end, as those of ``spans`` and their prefixes are.
        """
        codes = _BYTE_CODES.copy()
        if lower:
            codes[65:91] = codes[97:123]
        out = np.zeros(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            begin = int(starts[at])
            to = max(at + 1, int(np.searchsorted(ends, begin + _BLOCK, "right")))
            end = int(ends[to - 1])
            power, inverse = _power("up", end - begin), _power("down", end - begin)
            total = np.zeros(end - begin + 1, np.uint64)
            np.cumsum(codes[self.data[begin:end]] * power[:end - begin], out=total[1:])
            s, e = starts[at:to] - begin, ends[at:to] - begin
            out[at:to] = (total[e] - total[s]) * inverse[s]
            at = to
        return mix(out + (ends - starts).astype(np.uint64))


def _power(way: str, length: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse, modulo 2**64."""
    if way not in _powers or len(_powers[way]) <= length:
        factor = _BASE if way == "up" else pow(_BASE, -1, 2**64)
        row = np.full(max(length, _BLOCK) + 1, factor, np.uint64)
        row[0] = 1
        _powers[way] = np.multiply.accumulate(row)
    return _powers[way]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words of one text; of the whole sequence if it is shorter, but not empty."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * _SHINGLE_CODES[k]
    return mix(total)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about CHUNK_BYTES of text, and one row at least."""
    for batch in batches:
        size = np.diff(Texts(batch.column(column)).offsets)
        group = np.cumsum(size) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(size)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def with_text_columns(docs: DataFrame, fields: list[StructField], compute: Callable[[pa.Array], list[pa.Array]],
                      text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append columns that ``compute`` derives from chunks of the text column.

    ``keep`` names the columns of ``docs`` to return beside them (all by default). A kept column
    with the name of a new one is replaced by it.
    """
    new = {f.name for f in fields}
    kept = [f for f in docs.schema.fields if (keep is None or f.name in keep) and f.name not in new]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, text):
            yield pa.RecordBatch.from_arrays([*(chunk.column(n) for n in names), *compute(chunk.column(text))],
                                             [*names, *(f.name for f in fields)])

    needed = docs.select(*dict.fromkeys([*names, text]))
    return needed.mapInArrow(run, StructType([*kept, *fields]))
