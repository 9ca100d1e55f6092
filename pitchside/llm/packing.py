"""Pack documents into training sequences of a fixed length by the sum-of-squares rule.

A window is a sequence being filled, and its level is the number of tokens in it.  Each task keeps
a level array with the number of open windows at every level.  A document's full windows leave at
once; its remainder goes to the level where the sum of the squared counts of partly filled windows
grows least.  That keeps the levels varied, so that later remainders find a place that they fill
exactly.  When a task ends, the emptiest windows are cut up to fill the others, so at most one
sequence a task is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm import pieces
from pitchside.llm.words import slices

SEQUENCE_SCHEMA = "sequence_id long, n_tokens int, ids binary, pieces array<struct<doc_id: long, start: long, length: int, offset: int, doc_tokens: long>>"
_ARROW = pa.schema([("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("ids", pa.binary()), ("pieces", pa.list_(pa.struct([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("offset", pa.int32()), ("doc_tokens", pa.int64())])))])

#: A piece of a document: its id, first token, ids, and the document's token count.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Places pieces into windows of ``size`` tokens; full windows come back from ``place``."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece of at most ``size`` tokens; return the window if that fills it."""
        n, size = len(piece[2]), self.size
        # The change in the sum of squares when a window moves from level l to l + n; a full or a
        # new window counts for nothing.
        levels = self.count[:size + 1 - n]
        change = 2 * (self.count[n:] - levels) + 2
        change[0] = 2 * self.count[n] + 1 if n < size else 0
        if n < size:
            change[size - n] = 1 - 2 * self.count[size - n]
        change[1:][levels[1:] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change[::-1]))
        level = len(change) - 1 - level
        window = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        window.append(piece)
        if level + n == size:
            return window
        self.open[level + n].append(window)
        self.count[level + n] += 1
        return None

    def finish(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows from the emptiest; only the last may stay short."""
        left = [(level, window) for level in range(self.size - 1, 0, -1) for window in self.open[level]]
        first, last = 0, len(left) - 1
        while first <= last:
            level, window = left[first]
            while level < self.size and first < last:
                donor = left[last][1]
                doc_id, start, ids, total = donor.pop()
                take = min(self.size - level, len(ids))
                window.append((doc_id, start, ids[:take], total))
                level += take
                if take < len(ids):
                    donor.append((doc_id, start + take, ids[take:], total))
                last -= not donor
            yield window
            first += 1


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Sequences of at most ``size`` tokens that hold every token of every document once.

    Returns ``sequence_id`` (unique, not dense), ``n_tokens``, ``ids`` (little-endian unsigned
    32-bit numbers without padding) and ``pieces``, which say where each stretch comes from.
    ``end_id`` closes each document, so an empty or null text is one token long.  Rows with equal
    or null ids are documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, next_id = Packer(size), TaskContext.get().partitionId() << 33

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            out = []
            for window in windows:
                offsets = np.cumsum([0, *(len(p[2]) for p in window)]).tolist()
                out.append({"sequence_id": next_id, "n_tokens": offsets[-1], "ids": np.concatenate([p[2] for p in window]).astype("<u4").tobytes(),
                            "pieces": [{"doc_id": d, "start": s, "length": len(i), "offset": o, "doc_tokens": t} for (d, s, i, t), o in zip(window, offsets)]})
                next_id += 1
            return pa.RecordBatch.from_pylist(out, _ARROW)

        for batch in batches:
            for part in slices(batch, size=8 << 20):
                ids, ends = pieces.encode(tokenizer, part.column("text"))
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
                full = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                    whole = a + (b - a) // size * size
                    full += [[(doc_id, x - a, ids[x:x + size], b - a)] for x in range(a, whole, size)]
                    if whole < b and (window := packer.place((doc_id, whole - a, ids[whole:b].copy(), b - a))):
                        full.append(window)
                for i in range(0, len(full), 1000):
                    yield rows(full[i:i + 1000])
        rest = list(packer.finish())
        for i in range(0, len(rest), 1000):
            yield rows(rest[i:i + 1000])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SEQUENCE_SCHEMA)
