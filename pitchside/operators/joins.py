"""Key-membership joins used by the idempotent ingest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating every key with ``<=>``, so NULL matches NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def stored_keys(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples of a stored table; the partial aggregate shrinks it before the shuffle."""
    return stored.select(*keys).distinct()


def anti_join_keys(df: DataFrame, stored: DataFrame, keys: Sequence[str],
                   null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key is not stored yet.

    With ``null_safe`` a NULL key part matches a stored NULL, as tuple membership does;
    otherwise NULL ids never match (callers drop them first).
    """
    known = stored_keys(stored, keys)
    if not null_safe:
        return df.join(known, list(keys), "left_anti")
    known = known.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(known[f"_k_{k}"]) for k in keys])
    return df.join(known, cond, "left_anti")


def semi_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str],
                   null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df``."""
    known = stored_keys(keys_df, keys)
    if not null_safe:
        return df.join(known, list(keys), "left_semi")
    known = known.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(known[f"_k_{k}"]) for k in keys])
    return df.join(known, cond, "left_semi")
