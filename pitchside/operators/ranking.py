"""Ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rn") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number`` followed by a filter becomes a partial ``WindowGroupLimit`` before the
    shuffle, so each map task sends at most ``k`` rows per group, however large the group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def competition_rank(df: DataFrame, group: Sequence[str], value: str, rank_col: str = "rank") -> DataFrame:
    """Rank = 1 + number of rows of the group with a strictly greater ``value``; NULL ranks last.

    Computed over the distinct values of each group rather than its rows: rows are counted
    per (group, value) with a partial aggregate, the running total over those few values gives
    each value's rank, and the ranks join back on (group, value), NULL matching NULL.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(*[F.col(c).alias(f"_r_{c}") for c in (*group, value)],
                          (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    cond = [df[c].eqNullSafe(ranks[f"_r_{c}"]) for c in (*group, value)]
    return df.join(ranks, cond, "inner").drop(*[f"_r_{c}" for c in (*group, value)])
