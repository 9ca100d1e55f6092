"""Declarative data-quality checks.  Each returns the violating rows; an empty result passes.

Every check is one filter or one grouped count, so it runs as a scan plus at most one
shuffle of the checked columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen in two or more rows, with ``n_rows``; NULLs are ignored."""
    return (df.select(column).filter(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
              .filter(F.col("n_rows") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL, all columns kept."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each distinct non-NULL value outside ``values`` (exact match) as ``value``, with ``n_rows``."""
    return (df.select(F.col(column).cast("string").alias("value"))
              .filter(F.col("value").isNotNull() & ~F.col("value").isin(list(values)))
              .groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column tuples occurring in two or more rows, with ``n_rows``; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))
              .filter(F.col("n_rows") > 1))


def orphan_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row with ``orphans``: child rows whose non-NULL key is absent from the parent."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    rows = child.select(F.col(child_col).alias("_child_key")).filter(F.col("_child_key").isNotNull())
    return (rows.join(keys, rows["_child_key"] == keys["_parent_key"], "left_anti")
                .agg(F.count(F.lit(1)).alias("orphans")))


def schema_mismatches(df: DataFrame, contract: Sequence[tuple[str, str, bool]]) -> list[tuple[str, str, str]]:
    """Differences between a DataFrame's columns and a declared (name, type, nullable) contract:
    (column, expected, found) for every missing, extra or differently typed column."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected = {name: dtype for name, dtype, _ in contract}
    out = []
    for name, dtype in expected.items():
        if name not in found:
            out.append((name, dtype, "missing"))
        elif found[name] != dtype:
            out.append((name, dtype, found[name]))
    out.extend((name, "absent", dtype) for name, dtype in found.items() if name not in expected)
    return out
