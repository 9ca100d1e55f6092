"""Token files: ids of many documents in one array, with Elias-Fano coded document boundaries.

A shard holds whole documents in ascending ``doc_id`` order: ``ids`` is their concatenated ids
in the narrowest unsigned type that fits the vocabulary, and ``ends`` is the increasing list of
their end positions.  Elias-Fano coding splits each end into low bits, stored as they are, and a
high part, stored as the gaps between set bits; it takes about two bits a document more than the
low bits.  Reading a shard decodes its whole list of ends.  Shards are rows of Parquet files, so any Spark file system can hold them and
a failed task's output never shows.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm import pieces
from pitchside.llm.words import slices

#: A shard ends with the text slice that brings it here; a longer document makes a longer shard.
SHARD_TEXT_BYTES = 24 << 20

SHARD_SCHEMA = "part int, before long, doc_ids binary, n_docs long, n_ids long, width int, ids binary, ends binary"
_HEADER = struct.Struct("<QQB")
_SAMPLE = 256


class EliasFano:
    """A non-decreasing list of numbers in compact form, with access to each by its index."""

    def __init__(self, count: int, universe: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.universe, self.low_bits, self.low, self.high = count, universe, low_bits, low, high
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        # The byte that holds every 256th set bit, and the set bits before that byte.
        self.sample = np.searchsorted(ones, np.arange(0, count, _SAMPLE), side="right").astype(np.uint32)
        self.before = np.where(self.sample > 0, ones[self.sample.astype(np.int64) - 1], 0).astype(np.uint32) if count else self.sample

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        low_bits = max(0, int(universe // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((universe >> low_bits) + n + 1, dtype=np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, universe, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        return _HEADER.pack(self.count, self.universe, self.low_bits) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, universe, low_bits = _HEADER.unpack_from(data)
        cut = _HEADER.size + (count * low_bits + 7) // 8
        return cls(count, universe, low_bits, np.frombuffer(data[_HEADER.size:cut], np.uint8), np.frombuffer(data[cut:], np.uint8))

    def _low(self, first: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, np.int64)
        a, b = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[a // 8:(b + 7) // 8], bitorder="little")[a % 8:a % 8 + b - a]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (np.int64(1) << np.arange(self.low_bits))

    def select(self, i: int) -> int:
        """The i-th number, read from the bytes between two samples."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        byte, skip = int(self.sample[i // _SAMPLE]), int(self.before[i // _SAMPLE])
        stop = int(self.sample[i // _SAMPLE + 1]) + 1 if i // _SAMPLE + 1 < len(self.sample) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[byte:stop], bitorder="little"))
        return ((byte * 8 + int(ones[i - skip]) - i) << self.low_bits) | int(self._low(i, 1)[0])

    def decode(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        return ((ones - np.arange(self.count)) << self.low_bits) | self._low(0, self.count)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int, fold: bool = False) -> None:
    """Encode every text and write token files below ``path``, in ascending ``doc_id`` order.

    ``end_id`` closes each document.  ``fold`` may be set for tokenizers that lower-case and drop
    white space.  Rows with a null ``doc_id`` come first and rows with equal ids follow each other
    by text; a null text is an empty one.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if pieces.load_tokenizer(tokenizer).get_vocab_size() <= 1 << 16 else 4
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in slices(batch, size=SHARD_TEXT_BYTES):
                ids, ends = pieces.encode(tokenizer, piece.column("text"), fold)
                ids = np.insert(ids, ends[1:], end_id).astype(f"<u{width}")
                ends = ends[1:] + np.arange(1, len(ends))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, pa.schema([("doc_id", piece.schema.field("doc_id").type)])) as out:
                    out.write_batch(piece.select(["doc_id"]))
                row = [part, before, sink.getvalue().to_pybytes(), len(ends), len(ids), width, ids.tobytes(), EliasFano.encode(ends, len(ids)).to_bytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["part", "before", "doc_ids", "n_docs", "n_ids", "width", "ids", "ends"])
                before += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit numbers) per document."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One short row for each task that wrote, so it may go to every reader.
    starts = F.broadcast(parts.select("part", earlier.alias("earlier")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, width, ids, ends = (batch.column(c)[row].as_py() for c in ("start", "doc_ids", "width", "ids", "ends"))
                ends = EliasFano.from_bytes(ends).decode()
                begin = np.append(0, ends[:-1])
                data = np.frombuffer(ids, f"<u{width}").astype("<u4")
                offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.ipc.open_stream(doc_ids).read_all().column(0).combine_chunks(), pa.array(begin + start), pa.array(ends - begin),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(data)])],
                    ["doc_id", "start", "n_tokens", "ids"])

    joined = shards.join(starts, "part").select((F.col("earlier") + F.col("before")).alias("start"), "doc_ids", "width", "ids", "ends")
    return joined.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
