"""One row per key: the latest or the earliest by an ordering.

Both are grouped aggregates rather than a ``row_number`` window.
The aggregate runs a partial pass before the shuffle, so a key holding a large share of
the rows is reduced to one row per map partition instead of being sorted whole in one
task.  NULL keys form one group, as ``GROUP BY`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row(df: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: str = "_ingested_at") -> DataFrame:
    """Per key, a row with the greatest ``order_by`` (NULL orders lowest), taken whole.

    Rows tied on ``order_by`` are resolved by comparing the rows column by column (NULL
    lowest), so the choice is the same on every run and every partitioning, and can be
    stated in SQL as ``ORDER BY order_by DESC, c1 DESC NULLS LAST, c2 DESC NULLS LAST, ...``.
    Leaving out the last columns of ``df`` therefore changes no value of the others.
    """
    return (df.groupBy(*[F.col(f"`{k}`") for k in keys])
              .agg(F.max(F.struct(F.col(order_by).alias("order"), _row(df).alias("row"))).alias("_latest"))
              .select("_latest.row.*"))


def earliest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Per key, the row with the smallest ``order_by`` tuple, taken whole."""
    order = F.struct(*[F.col(c) for c in order_by])
    return (df.groupBy(*[F.col(f"`{k}`") for k in keys])
              .agg(F.min_by(_row(df), order).alias("_earliest"))
              .select("_earliest.*"))


def rows_at_latest(df: DataFrame, keys: Sequence[str], order_by: str = "_ingested_at") -> DataFrame:
    """Every row of each key whose ``order_by`` equals the key's greatest value (ties all kept)."""
    latest = df.groupBy(*keys).agg(F.max(order_by).alias("_max_order"))
    cond = [df[k].eqNullSafe(latest[k]) for k in keys] + [df[order_by] == latest["_max_order"]]
    return df.join(latest, cond, "left_semi")
