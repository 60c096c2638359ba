"""Words, lines and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A record batch's string column is already one run of bytes with offsets. The helpers here work on slices of that
run, so no Python object is made per word. White space is the byte 0x20 and 0x09-0x0D; every other character,
in any script, belongs to a word. Words never cross from one text to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays over a slice take eight bytes for each of its bytes, and several are held at once.
SLICE_BYTES = 256 << 10
TEXTS_AT_ONCE = 256
BASE = 0xD1342543DE82EF93  # odd, so that it has an inverse modulo 2**64

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SYMBOL_VALUES = np.random.default_rng(7).integers(1, 2**64 - 1, 256, dtype=np.uint64)
LOWERED_VALUES = SYMBOL_VALUES.copy()
LOWERED_VALUES[65:91] = SYMBOL_VALUES[97:123]


class TextSlice(NamedTuple):
    """Rows start..stop of a column: their bytes, and where each text begins in them (one offset more than texts)."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def short_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that a task holds copies and results of few texts."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about max_bytes; a longer text is a slice of its own. NULL is empty."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, where, what = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(what, np.uint8) if what is not None and what.size else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield TextSlice(start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class RollingHash:
    """64-bit hashes of any byte ranges of one slice, from one running sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray = SYMBOL_VALUES):
        up, self._down = _powers(1 << max(SLICE_BYTES.bit_length(), int(len(data) + 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mixed(found + (ends - starts).astype(np.uint64))

    def fixed(self, width: int) -> np.ndarray:
        """Hashes of every range of this width, by start."""
        found = self._sums[width:] - self._sums[:-width]
        found *= self._down[: len(found)]
        return mixed(found)


def words(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more than texts)."""
    inside = ~SPACE[part.data]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(part.data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, part.offsets)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of flags in each text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def windows(word_hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words within a text, and each run's first word."""
    count = len(word_hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[:count] == text[width - 1 :])
    total = np.zeros(len(at), np.uint64)
    for i in range(width):
        total = mixed(total * np.uint64(BASE) + word_hashes[at + i])
    return total, at


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text with fewer words than `width` has its whole word sequence as its one shingle; one without words has none.
    """
    for part in text_slices(column):
        starts, ends, first = words(part)
        hashed = RollingHash(part.data, LOWERED_VALUES).of(starts, ends)
        found, at = windows(hashed, first, width)
        bounds = np.searchsorted(at, first)
        for i in range(len(first) - 1):
            a, b = first[i], first[i + 1]
            if bounds[i + 1] > bounds[i]:
                yield np.unique(found[bounds[i] : bounds[i + 1]])
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for h in hashed[a:b]:
                    whole = mixed(whole * np.uint64(BASE) + h)
                yield whole
            else:
                yield np.empty(0, np.uint64)
