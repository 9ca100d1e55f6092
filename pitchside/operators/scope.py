"""Scoped deletion for full refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scope_condition(competition: Column, competition_value, season: Column | None = None,
                    season_value=None) -> Column:
    """True for rows inside the scope; NULL where a scope column is NULL."""
    cond = competition == F.lit(competition_value)
    if season_value is not None and season is not None:
        cond = cond & (season == F.lit(season_value))
    return cond


def delete_scope(df: DataFrame, competition_id, season_year=None,
                 competition_col: str = "competition_id", season_col: str = "season_year") -> DataFrame:
    """Every row outside the scope.  Rows whose scope is unknown (NULL) are kept; repeats stay."""
    cond = scope_condition(F.col(competition_col), competition_id, F.col(season_col), season_year)
    return df.filter(~F.coalesce(cond, F.lit(False)))
