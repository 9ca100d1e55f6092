"""Connected components, key filters and lineage cuts for operators that link rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.session import fresh_dir

#: Bits of a key filter; 16 MB whatever the input's size.
FILTER_BITS = 1 << 27


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, so lost executors cost no recomputation."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit table of fixed size with the bit of every 64-bit key set.

    ``may_hold`` tells which keys can be in it.  It never misses one; as the table fills, more
    others pass, which costs their readers time and changes no result.
    """
    bit = F.pmod(F.col(column), F.lit(FILTER_BITS))
    rows = (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 32768).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).collect())
    table = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for row in rows:
        table[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    bit = keys.astype(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``component``.

    Every round ties each id's neighbours to the smallest of them, first the larger ones and then
    the smaller ones, until only stars are left.  The number of rounds grows with the logarithm of
    the longest path, and no task needs the neighbours of one id together.
    """
    edges = stored(edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    mark = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lower, "u")
        edges = stored(small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lower).filter("u != v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(_spread("u", "v"))).first()
        if now == mark:
            return edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component")).unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        mark = now


def _spread(*columns: str) -> Column:
    """A hash small enough that sums of many stay exact."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 34).cast("decimal(38,0)")
