"""Incremental maintenance: high-water mark, strict watermark filter and keyed upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_mark(df: DataFrame, col: str = "_ingested_at") -> DataFrame:
    """One row: the greatest non-NULL stamp, NULL for an empty table or all-NULL stamps."""
    return df.agg(F.max(col).alias("high_water_mark"))


def max_per_group(df: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """Greatest non-NULL ``value`` per ``group`` (NULL forming its own group), all groups at once."""
    return df.groupBy(group).agg(F.max(value).alias(alias))


def watermark_micros(df: DataFrame | None, col: str = "_ingested_at") -> int | None:
    """The high-water mark as microseconds since the epoch, read with one small aggregate.

    Kept as an integer so no time zone is involved on the way back into a plan.
    """
    if df is None:
        return None
    return df.agg(F.max(F.unix_micros(F.col(col)))).first()[0]


def since_watermark(df: DataFrame, wm_micros: int | None, col: str = "_ingested_at") -> DataFrame:
    """Rows stamped strictly after the watermark; every row when the watermark is NULL.

    The bound folds to a timestamp literal, so the filter reaches the Parquet scan.
    """
    if wm_micros is None:
        return df
    return df.filter(F.col(col) > F.timestamp_micros(F.lit(wm_micros)))


class DuplicateKeyError(ValueError):
    """A merge batch holds a key more than once."""


def assert_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise when any key occurs twice in ``batch``; stops at the first repeat found."""
    dup = batch.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge batch repeats key {dup[0].asDict()}")


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 check_unique: bool = True) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row: matched keys are
    replaced, new keys inserted, nothing deleted.  Merging the same batch twice equals once.
    """
    if check_unique:
        assert_unique_keys(batch, keys)
    kept = target.join(batch.select(*keys).distinct(), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def replace_groups(target: DataFrame, batch: DataFrame, group_keys: Sequence[str],
                   changed: DataFrame) -> DataFrame:
    """Drop every target row of a changed group and add the batch rows: a merge keyed on the
    group rather than the row, for facts whose row ids may collide."""
    kept = target.join(changed.select(*group_keys).distinct(), list(group_keys), "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))
