"""The declared data-quality checks, the count reconciliation and the contract check.

The report runs every check on the full-build models and yields one row per check with the
number of rows the check returns.  Not-null and accepted-value checks of one model share a
single aggregate; each uniqueness check is one grouped count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.checks import orphan_count, schema_mismatches
from pitchside.operators.joins import stored_keys
from pitchside.plans.models import Models
from pitchside.schemas import (COMPETITION_TYPES, EVENT_TYPES, MART_CONTRACTS, MART_RELATIONSHIPS,
                               MATCH_STAGES, MATCH_STATUSES, MATCH_WINNERS, PLAYER_POSITIONS,
                               STANDING_TYPES)


@dataclass(frozen=True)
class Check:
    model: str
    check_type: str          # unique, not_null, accepted_values, unique_combination
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()

    @property
    def column_list(self) -> str:
        return ",".join(self.columns)


def _pk(model: str, col: str) -> list[Check]:
    return [Check(model, "unique", (col,)), Check(model, "not_null", (col,))]


def _nn(model: str, *cols: str) -> list[Check]:
    return [Check(model, "not_null", (c,)) for c in cols]


def _av(model: str, col: str, values: tuple[str, ...]) -> Check:
    return Check(model, "accepted_values", (col,), values)


def declared_checks() -> list[Check]:
    """The 69 declared checks: 26 on staging, 8 on intermediate and 35 on mart models."""
    standings_key = ("competition_id", "season_year", "matchday", "type", "team_id")
    scorers_key = ("competition_id", "season_year", "person_id")
    return [
        *_pk("stg_areas", "area_id"),
        *_pk("stg_competitions", "competition_id"), _av("stg_competitions", "type", COMPETITION_TYPES),
        *_pk("stg_matches", "match_id"), _av("stg_matches", "status", MATCH_STATUSES),
        _av("stg_matches", "stage", MATCH_STAGES), _av("stg_matches", "winner", MATCH_WINNERS),
        *_pk("stg_teams", "team_id"),
        *_pk("stg_persons", "person_id"), _av("stg_persons", "position", PLAYER_POSITIONS),
        Check("stg_standings", "unique_combination", standings_key),
        *_nn("stg_standings", "competition_id", "season_year", "matchday", "type"),
        _av("stg_standings", "type", STANDING_TYPES), *_nn("stg_standings", "team_id"),
        Check("stg_top_scorers", "unique_combination", scorers_key),
        *_nn("stg_top_scorers", *scorers_key),
        *_pk("int_match_events", "event_id"), *_nn("int_match_events", "event_type"),
        _av("int_match_events", "event_type", EVENT_TYPES), *_nn("int_match_events", "match_id"),
        Check("int_competition_seasons", "unique_combination", ("competition_id", "season_year")),
        *_nn("int_competition_seasons", "competition_id", "season_year"),
        *_pk("dim_areas", "area_id"), *_pk("dim_competitions", "competition_id"),
        *_pk("dim_teams", "team_id"), *_pk("dim_persons", "person_id"),
        *_pk("dim_seasons", "season_key"), *_nn("dim_seasons", "competition_id", "season_year"),
        *_pk("fct_matches", "match_id"), *_nn("fct_matches", "competition_id"),
        _av("fct_matches", "status", MATCH_STATUSES), _av("fct_matches", "stage", MATCH_STAGES),
        _av("fct_matches", "winner", MATCH_WINNERS),
        *_pk("fct_standings", "standing_id"),
        *_nn("fct_standings", "competition_id", "season_year", "team_id", "type"),
        _av("fct_standings", "type", STANDING_TYPES),
        *_pk("fct_top_scorers", "scorer_id"), *_nn("fct_top_scorers", *scorers_key),
        *_pk("fct_match_events", "event_id"), *_nn("fct_match_events", "match_id", "event_type"),
        _av("fct_match_events", "event_type", EVENT_TYPES),
    ]


def _row_checks(model: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failure counts of the not-null and accepted-value checks of one model, in one aggregate."""
    exprs = []
    for i, c in enumerate(checks):
        col = F.col(c.columns[0])
        if c.check_type == "not_null":
            exprs.append(F.count_if(col.isNull()).alias(f"c{i}"))
        else:
            bad = col.isNotNull() & ~col.cast("string").isin(list(c.values))
            exprs.append(F.count_distinct(F.when(bad, col.cast("string"))).alias(f"c{i}"))
    wide = df.agg(*exprs)
    pairs = [F.struct(F.lit(c.check_type).alias("check_type"), F.lit(c.column_list).alias("columns"),
                      F.col(f"c{i}").cast("long").alias("failures")) for i, c in enumerate(checks)]
    return wide.select(F.lit(model).alias("model"), F.inline(F.array(*pairs)))


def _group_check(model: str, df: DataFrame, c: Check) -> DataFrame:
    rows = df.select(*c.columns)
    if c.check_type == "unique":
        rows = rows.filter(F.col(c.columns[0]).isNotNull())
    dup = rows.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return dup.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(c.check_type).alias("check_type"),
        F.lit(c.column_list).alias("columns"), "failures")


def quality_report(models: Models, checks: list[Check] | None = None) -> DataFrame:
    """One row per check: model, check_type, columns, failures and passed."""
    checks = checks or declared_checks()
    parts = []
    for model in dict.fromkeys(c.model for c in checks):
        df = models.model(model)
        mine = [c for c in checks if c.model == model]
        row_checks = [c for c in mine if c.check_type in ("not_null", "accepted_values")]
        if row_checks:
            parts.append(_row_checks(model, df, row_checks))
        parts.extend(_group_check(model, df, c) for c in mine
                     if c.check_type in ("unique", "unique_combination"))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def reconcile_counts(models: Models) -> DataFrame:
    """Each fact's row count against the distinct source keys of its raw table.

    Sources: distinct non-NULL match ids; distinct (competition, season, matchday, type,
    team) over the stored standings tables, NULLs equal; distinct scorer keys; and the
    number of events in each match's current row.
    """
    raw_m, raw_s, raw_t = models.raw("raw_matches"), models.raw("raw_standings"), models.raw("raw_top_scorers")
    n = F.count(F.lit(1))

    entry = F.explode(F.from_json("table", "array<struct<team: struct<id: string>>>"))
    standing_keys = (raw_s.select("competition_id", "season_year", "matchday", "type", entry.alias("e"))
                     .select("competition_id", "season_year", "matchday", "type",
                             F.col("e.team.id").cast("long").alias("team_id")).distinct())
    sources = {
        "fct_matches": raw_m.select("id").filter(F.col("id").isNotNull()).distinct().agg(n.alias("k")),
        "fct_standings": standing_keys.agg(n.alias("k")),
        "fct_top_scorers": stored_keys(raw_t, ["competition_id", "season_year", "player_id"]).agg(n.alias("k")),
        "fct_match_events": models.current_matches.agg(F.sum(sum(
            F.coalesce(F.size(F.from_json(c, "array<string>")), F.lit(0))
            for c in ("goals", "bookings", "substitutions"))).alias("k")),
    }
    source_counts = reduce(DataFrame.unionByName, [
        src.select(F.lit(fact).alias("fact"), F.coalesce(F.col("k"), F.lit(0)).cast("long").alias("source_keys"))
        for fact, src in sources.items()])
    fact_counts = reduce(DataFrame.unionByName, [
        models.model(fact).agg(n.cast("long").alias("fact_rows")).select(F.lit(fact).alias("fact"), "fact_rows")
        for fact in sources])
    return (source_counts.join(fact_counts, "fact")
            .withColumn("matched", F.col("source_keys") == F.col("fact_rows")))


def check_contract(models: Models) -> DataFrame:
    """Orphan counts of every declared mart relationship (reports only, never blocks)."""
    parts = [orphan_count(models.model(child), ccol, models.model(parent), pcol)
             .select(F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
                     F.col("orphans").cast("long").alias("orphans"))
             for child, ccol, parent, pcol in MART_RELATIONSHIPS]
    return reduce(DataFrame.unionByName, parts)


def contract_mismatches(spark: SparkSession, models: Models) -> DataFrame:
    """One row for every mart column that is missing, extra or of another type than the contract declares."""
    rows = [(mart, *m) for mart, contract in MART_CONTRACTS.items()
            for m in schema_mismatches(models.model(mart), contract)]
    return spark.createDataFrame(rows, "mart string, column string, expected string, found string")
