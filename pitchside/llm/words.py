"""Vectorised words: boundaries and 64-bit hashes of every word in an Arrow column of texts.

A word is a longest run of bytes other than the six ASCII white-space characters.  All
functions work on whole texts, a few megabytes at a time, without a Python loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is hashed in slices of about this many bytes, to bound a worker's memory; a longer text makes a
#: slice of its own.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES_LOWER = _BYTES.copy()
_BYTES_LOWER[65:91] = _BYTES[97:123]


def inverse(odd: np.uint64) -> np.uint64:
    """The number that gives 1 when multiplied with ``odd`` modulo 2**64."""
    return np.uint64(pow(int(odd), -1, 2**64))


class _Powers:
    """Powers of a base modulo 2**64, kept and extended as longer inputs need them."""

    def __init__(self, base: np.uint64):
        self.base, self.table = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, SLICE_BYTES + 1), self.base, dtype=np.uint64)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(inverse(_BASE))
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_WORD_UP, _WORD_DOWN = _Powers(_WORD_BASE), _Powers(inverse(_WORD_BASE))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's offset in it plus the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``size`` bytes of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else []
    for a, b in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(a, b - a)
    give_back()


def give_back() -> None:
    """Return freed memory to the system: an idle Python worker shares its container with the JVM."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


@dataclass
class Words:
    """Words of several texts in order: text i has the words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def text_of(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each run of ``size`` words that starts at a word, and whether one text holds it all."""
        n = len(self.hash)
        whole = np.zeros(n, dtype=bool)
        hashes = np.zeros(n, dtype=np.uint64)
        if n >= size:
            sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(self.hash * _WORD_UP.upto(n), out=sums[1:])
            hashes[:n - size + 1] = mix((sums[size:] - sums[:n - size + 1]) * _WORD_DOWN.upto(n - size + 1))
            last = np.repeat(self.first[1:], np.diff(self.first))
            whole = np.arange(size, n + size) <= last
        return hashes, whole


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; ``lower`` hashes A-Z as a-z."""
    data, offsets = buffers(texts)
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    start = np.flatnonzero(change & inside[1:])
    end = np.flatnonzero(change & inside[:-1])
    # Two texts touch without white space between them: cut the word at the border.
    border = offsets[1:-1]
    border = np.unique(border[(border > 0) & (border < n)])
    border = border[inside[border] & inside[border + 1]]
    if len(border):
        start, end = np.sort(np.append(start, border)), np.sort(np.append(end, border))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_BYTES_LOWER if lower else _BYTES)[data] * _UP.upto(n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _DOWN.upto(n + 1)[start])
    return Words(data, start, end, np.searchsorted(start, offsets), hashes)
