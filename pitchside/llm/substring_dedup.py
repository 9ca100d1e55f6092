"""Remove long passages that an earlier document already has.

Every run of ``span`` words is hashed, and a run that a document with a smaller id has too is removed.
Runs are looked up one by one instead of growing long factors greedily, since a greedy factor can end
inside another repeated passage and hide the runs across its end.  Every run has an anchor, its smallest
hash of ``ANCHOR`` words; equal runs have equal anchors, so only runs whose anchor is in several
documents are grouped by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.graphs import key_filter, may_hold
from pitchside.llm.words import Words, slices, words

#: Words of an anchor.
ANCHOR = 12


def anchors(found: Words, span: int) -> np.ndarray:
    """The anchor of the run of ``span`` words that starts at each word."""
    least, width, wanted = found.windows(min(ANCHOR, span))[0], 1, max(1, span - ANCHOR + 1)
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least, np.append(least[step:], least[-step:]))
        width += step
    return least


def _starts(docs: DataFrame, span: int, shared: np.ndarray | None) -> DataFrame:
    """Without ``shared``: each document's anchors.  With it: the hash and place of every run whose anchor it may hold."""
    table = None if shared is None else docs.sparkSession.sparkContext.broadcast(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"))
                run_hash, whole = found.windows(span)
                if not whole.any():
                    continue
                anchor, ids = anchors(found, span), part.column("doc_id").to_numpy(zero_copy_only=False)
                at = np.flatnonzero(whole)
                owner = found.text_of()[at]
                if table is None:
                    new = np.append(True, (anchor[at[1:]] != anchor[at[:-1]]) | (owner[1:] != owner[:-1]))
                    yield pa.RecordBatch.from_arrays([pa.array(anchor[at[new]].view(np.int64)), pa.array(ids[owner[new]])], ["anchor", "doc_id"])
                else:
                    keep = may_hold(table.value, anchor[at])
                    at, owner = at[keep], owner[keep]
                    yield pa.RecordBatch.from_arrays([pa.array(run_hash[at].view(np.int64)), pa.array(ids[owner]), pa.array((at - found.first[owner]).astype(np.int32))], ["run", "doc_id", "word"])

    return docs.mapInArrow(run, "anchor long, doc_id long" if shared is None else "run long, doc_id long, word int")


def repeated_starts(docs: DataFrame, span: int = 50) -> DataFrame:
    """``doc_id`` and ``starts``: the words where a run of ``span`` words begins that also begins in
    a document with a smaller id."""
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    seen = _starts(docs, span, None).groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    runs = _starts(docs, span, key_filter(seen.filter("low < high"), "anchor"))
    first = runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("run", "low")
    return runs.join(first, "run").filter("low < doc_id").groupBy("doc_id").agg(F.collect_list("word").alias("starts"))


def remove_repeats(docs: DataFrame, span: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by blanks.

    Ids should be distinct.  A text without words, or a null one, keeps an empty text; rows without
    an id lose nothing and are compared with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"))
                starts = part.column("starts")
                lists = starts.value_lengths().fill_null(0).to_numpy()
                # Count the runs that open and close at each word; a word inside any is removed.
                depth = np.zeros(len(found.hash) + 1, dtype=np.int32)
                at = starts.flatten().to_numpy() + np.repeat(found.first[:-1], lists)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + span, -1)
                gone = np.cumsum(depth)[:-1] > 0
                n_words = np.diff(found.first)
                removed = np.append(0, np.cumsum(gone))
                removed = removed[found.first[1:]] - removed[found.first[:-1]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words), pa.array(removed), _joined(found, ~gone)], ["doc_id", "n_words", "n_removed", "kept"])

    joined = docs.join(repeated_starts(docs, span), "doc_id", "left")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def _joined(found: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text with one blank between them."""
    start, end = found.start[keep], found.end[keep]
    before = np.append(0, np.cumsum(keep))[found.first]
    length = end - start + 1
    stop = np.cumsum(length)
    # Every word is copied with the byte after it, which becomes the blank; each text drops its last one.
    at = np.repeat(start - (stop - length), length) + np.arange(stop[-1] if len(stop) else 0)
    data = np.append(found.data, np.uint8(32))[at]
    data[stop - 1] = 32
    some = np.diff(before) > 0
    data = np.delete(data, stop[before[1:][some] - 1] - 1)
    sizes = np.append(0, stop)[before]
    offsets = np.append(0, np.cumsum(np.diff(sizes) - some))
    return pa.Array.from_buffers(pa.string(), len(some), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
