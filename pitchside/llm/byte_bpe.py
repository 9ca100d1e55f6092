"""Byte-level BPE encoding in overlapping chunks, and decoding.

A long text is cut into chunks that overlap.  Each chunk is split into pre-tokens on its own, in
parallel.  A chunk that starts inside a pre-token is wrong at first, but from the first boundary
that it shares with the chunk before it, both agree.  The text is stitched there, and the stretches
between the seams are encoded.  Chunks whose overlap holds no common boundary, such as parts of one
endless word, are joined and split again as one.  So the ids equal those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.graphs import stored

#: How the vocabularies split text before the merges: contractions, letters, digits, other marks,
#: white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a chunk and of the overlap with the next one.
CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 1 << 10


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str, pattern: str = SPLIT_PATTERN):
    """The encoding of a rank file, without special tokens."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str, pattern: str) -> list[int]:
    """Where pre-tokens start.  The last one is left out: what follows the text could change it."""
    import regex

    return [m.start() for m in regex.finditer(pattern, text)][:-1]


def _map_rows(df: DataFrame, row, schema: str) -> DataFrame:
    """Apply ``row``, which yields tuples, to every row, a few at a time."""
    names = [field.split()[0] for field in re.split(r",\s*(?![^<]*>)", schema)]
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    arrow = pa.schema([(n, types[f.split()[1]]) for n, f in zip(names, re.split(r",\s*(?![^<]*>)", schema))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                out = [x for values in zip(*(c.to_pylist() for c in part.columns)) for x in row(*values)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[] for _ in names], arrow.types)], schema=arrow)

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Return ``doc_id`` and ``ids`` (little-endian unsigned 32-bit numbers) for every row.

    A null text is an empty one and has no ids.  Ids may repeat or be null: the chunks of
    a long text are put together by a number of its own.
    """
    def to_ids(text: str | None) -> bytes:
        import numpy as np

        return np.asarray(load_encoding(ranks_path, pattern).encode_ordinary(text or ""), dtype="<u4").tobytes()

    def cut(row, text):
        for part, start in enumerate(range(0, len(text), chunk)):
            yield row, part, text[start:start + chunk + overlap]

    def ends(row, part, text):
        found = boundaries(text, pattern)
        yield row, part, [0, *(x for x in found if 0 < x < overlap)] if part == 0 else [x for x in found if x < overlap], [x - chunk for x in found if x >= chunk]

    def encode_stretch(row, stretch, begin, texts, tail):
        # Whole chunks up to the seam that ends the stretch; the last chunk adds its overlap.
        text = "".join(t[:chunk] for t in texts) + texts[-1][chunk:]
        stop = len(text) if tail is None else (len(texts) * chunk + tail)
        yield row, stretch, to_ids(text[begin:stop])

    def join(row, parts):
        yield row, b"".join(parts)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = _map_rows(rows.filter(~is_long), lambda doc_id, text: [(doc_id, to_ids(text))], "doc_id long, ids binary")
    # Written, so that each text keeps its number when tasks run again.
    long_rows = stored(rows.filter(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    chunks = _map_rows(long_rows.select("row", "text"), cut, "row long, part int, text string").repartition("row", "part")
    order = Window.partitionBy("row").orderBy("part")
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    seams = (_map_rows(chunks, ends, "row long, part int, head array<int>, tail array<int>")
             .select("row", "part", F.when(F.col("part") == 0, 0).otherwise(common).alias("seam"))
             .withColumn("stretch", F.last(F.when(F.col("seam").isNotNull(), F.col("part")), ignorenulls=True).over(order))
             .withColumn("next_seam", F.lead("seam").over(order)))
    stretches = (chunks.join(seams, ["row", "part"]).groupBy("row", "stretch")
                 .agg(F.max("seam").alias("begin"), F.array_sort(F.collect_list(F.struct("part", "text"))).getField("text").alias("texts"),
                      F.max("next_seam").alias("tail")))
    coded = _map_rows(stretches, encode_stretch, "row long, stretch int, ids binary")
    whole = coded.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("stretch", "ids"))).getField("ids").alias("parts"))
    joined = _map_rows(whole, join, "row long, ids binary").join(long_rows.select("row", "doc_id"), "row")
    return short.unionByName(joined.select("doc_id", "ids"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ids put together, to ``doc_id`` and ``ids``."""
    def row(doc_id, ids):
        import numpy as np

        yield doc_id, ids, load_encoding(ranks_path).decode_bytes(np.frombuffer(ids, "<u4").tolist())

    return _map_rows(encoded.select("doc_id", "ids"), row, "doc_id long, ids binary, decoded binary")
