"""Compare a query's Spark result with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "pitchside" / "sql"
TABLES = ("api_responses", "raw_areas", "raw_competitions", "raw_matches", "raw_teams", "raw_persons",
          "raw_standings", "raw_top_scorers")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def duck_rows(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(spark_df, folder: str, name: str) -> str | None:
    """None when the multisets of rows are equal; otherwise a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(folder, name)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return None
    only_s, only_d = a - b, b - a
    return (f"{sum(only_s.values())} rows only in Spark, {sum(only_d.values())} only in SQL; "
            f"e.g. {list(only_s)[:1]} / {list(only_d)[:1]}")
