"""Key expressions: hashed surrogate keys, season keys and season years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL part of a surrogate key, so that NULL and '' hash differently.
SURROGATE_NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lowercase hex MD5 of the parts as text joined by '-', each NULL written as the marker."""
    parts = [F.coalesce((c if isinstance(c, Column) else F.col(c)).cast("string"),
                        F.lit(SURROGATE_NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def season_key(code: str | Column, year: str | Column) -> Column:
    """'CODE-YYYY', NULL when either part is NULL (``concat`` propagates NULL)."""
    code_c = code if isinstance(code, Column) else F.col(code)
    year_c = year if isinstance(year, Column) else F.col(year)
    return F.concat(code_c, F.lit("-"), year_c.cast("string"))


def season_year_of(start_date: str | Column) -> Column:
    """Season start year: the first four characters of the start date read as an integer."""
    s = start_date if isinstance(start_date, Column) else F.col(start_date)
    return F.substring(s, 1, 4).cast("long")
