"""Ingest jobs: landed API records to rows appended to the raw tables.

Every job follows the same shape.  Records of one resource come from the landing scan
(``sources.landing.payload_records``) as VARIANTs; they are shaped into raw rows, reduced
to the earliest landed record per key (fetched_at, then response_id, then ordinal) and
anti-joined with the keys already stored, so the first write wins and a rerun appends
nothing.  All competitions and seasons go through one plan; the only exchanges are the
key aggregate and the key join.

Each job returns the raw columns plus ``_response_id``, the response a row came from, which
the run summary uses to attribute new rows; ``raw_columns`` drops it before writing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.json import canonical_json, json_text, variant_field
from pitchside.operators.dedup import earliest_by_key, rows_at_latest
from pitchside.operators.joins import anti_join_keys, semi_join_keys
from pitchside.schemas import (FREE_PLAN_CODES, MIN_SEASON_YEAR, RAW_AREAS, RAW_COMPETITIONS, RAW_MATCHES,
                               RAW_PERSONS, RAW_STANDINGS, RAW_TEAMS, RAW_TOP_SCORERS)

LANDING_ORDER = ["fetched_at", "response_id", "ordinal"]
R = "record"


def stamp(batch_micros: int) -> Column:
    """The batch timestamp shared by every row of one ingest call."""
    return F.timestamp_micros(F.lit(batch_micros))


def raw_columns(df: DataFrame, schema) -> DataFrame:
    return df.select(*[f.name for f in schema.fields])


def _ts(path: str) -> Column:
    return variant_field(R, path, "string").cast("timestamp")


def _of(records: DataFrame, resource: str) -> DataFrame:
    return records.filter(F.col("resource") == resource)


def _first_new_by_id(rows: DataFrame, stored: DataFrame, batch_micros: int, schema) -> DataFrame:
    """Earliest landed row per non-NULL id whose id is not stored, stamped with the batch time."""
    # Stored ids go first, so that most records of a later day are neither compared nor carried along.
    new = anti_join_keys(rows.filter(F.col("id").isNotNull()), stored.select("id").filter(F.col("id").isNotNull()), ["id"])
    first = earliest_by_key(new, ["id"], LANDING_ORDER)
    return first.select(*[f.name for f in schema.fields if f.name != "_ingested_at"],
                      stamp(batch_micros).alias("_ingested_at"), F.col("response_id").alias("_response_id"))


def area_rows(records: DataFrame) -> DataFrame:
    return _of(records, "areas").select(
        variant_field(R, "$.id", "bigint").alias("id"), variant_field(R, "$.name").alias("name"),
        variant_field(R, "$.code").alias("code"), json_text(R, "$.parentArea", "null").alias("parent_area"),
        json_text(R, "$.childAreas", "[]").alias("child_areas"), *LANDING_ORDER)


def ingest_areas(records: DataFrame, raw_areas: DataFrame, batch_micros: int) -> DataFrame:
    return _first_new_by_id(area_rows(records), raw_areas, batch_micros, RAW_AREAS)


def competition_rows(records: DataFrame, codes: Sequence[str] = FREE_PLAN_CODES) -> DataFrame:
    """Competition records whose code is exactly one of ``codes`` (NULL dropped)."""
    return (_of(records, "competitions").select(
        variant_field(R, "$.id", "bigint").alias("id"), variant_field(R, "$.name").alias("name"),
        variant_field(R, "$.code").alias("code"), variant_field(R, "$.type").alias("type"),
        variant_field(R, "$.emblem").alias("emblem"), _ts("$.lastUpdated").alias("last_updated"),
        json_text(R, "$.area", "null").alias("area"), json_text(R, "$.seasons", "[]").alias("seasons"),
        json_text(R, "$.currentSeason", "null").alias("current_season"), *LANDING_ORDER)
        .filter(F.col("code").isin(*codes)))


def ingest_competitions(records: DataFrame, raw_competitions: DataFrame, batch_micros: int,
                        codes: Sequence[str] = FREE_PLAN_CODES) -> DataFrame:
    return _first_new_by_id(competition_rows(records, codes), raw_competitions, batch_micros, RAW_COMPETITIONS)


_MATCH_OBJECTS = {"area": "area", "competition": "competition", "season": "season", "home_team": "homeTeam",
                  "away_team": "awayTeam", "score": "score", "odds": "odds"}
_MATCH_ARRAYS = ("goals", "bookings", "substitutions", "penalties", "referees")


def match_rows(records: DataFrame) -> DataFrame:
    json_cols = {**{k: json_text(R, f"$.{v}", "null") for k, v in _MATCH_OBJECTS.items()},
                 **{k: json_text(R, f"$.{k}", "[]") for k in _MATCH_ARRAYS}}
    return _of(records, "matches").select(
        variant_field(R, "$.id", "bigint").alias("id"), _ts("$.utcDate").alias("utc_date"),
        variant_field(R, "$.status").alias("status"), variant_field(R, "$.matchday", "bigint").alias("matchday"),
        variant_field(R, "$.stage").alias("stage"), _ts("$.lastUpdated").alias("last_updated"),
        variant_field(R, "$.attendance", "bigint").alias("attendance"), variant_field(R, "$.venue").alias("venue"),
        *[json_cols[f.name].alias(f.name) for f in RAW_MATCHES.fields if f.name in json_cols],
        *LANDING_ORDER)


def ingest_matches(records: DataFrame, raw_matches: DataFrame, batch_micros: int) -> DataFrame:
    return _first_new_by_id(match_rows(records), raw_matches, batch_micros, RAW_MATCHES)


def team_rows(records: DataFrame) -> DataFrame:
    return _of(records, "teams").select(
        variant_field(R, "$.id", "bigint").alias("id"), variant_field(R, "$.name").alias("name"),
        variant_field(R, "$.shortName").alias("short_name"), variant_field(R, "$.tla").alias("tla"),
        variant_field(R, "$.address").alias("address"), variant_field(R, "$.website").alias("website"),
        variant_field(R, "$.founded", "bigint").alias("founded"),
        variant_field(R, "$.clubColors").alias("club_colors"), variant_field(R, "$.venue").alias("venue"),
        _ts("$.lastUpdated").alias("last_updated"), json_text(R, "$.area", "null").alias("area"),
        json_text(R, "$.coach", "null").alias("coach"),
        json_text(R, "$.runningCompetitions", "[]").alias("running_competitions"),
        json_text(R, "$.squad", "[]").alias("squad"), json_text(R, "$.staff", "[]").alias("staff"),
        *LANDING_ORDER)


def ingest_teams(records: DataFrame, raw_teams: DataFrame, batch_micros: int) -> DataFrame:
    return _first_new_by_id(team_rows(records), raw_teams, batch_micros, RAW_TEAMS)


def squad_members(records: DataFrame) -> DataFrame:
    """One row per squad entry of every landed team record, stored teams included."""
    teams = _of(records, "teams").select(
        "response_id", "ordinal", variant_field(R, "$.id", "bigint").alias("team_id"),
        F.posexplode(F.try_variant_get(R, "$.squad", "array<variant>")).alias("squad_index", "m"))
    m = F.col("m")
    return teams.select("response_id", "ordinal", F.col("squad_index").cast("int").alias("squad_index"),
                        "team_id", variant_field(m, "$.id", "bigint").alias("person_id"),
                        variant_field(m, "$.name").alias("name"), variant_field(m, "$.position").alias("position"))


def missing_persons(squad: DataFrame, raw_persons: DataFrame) -> DataFrame:
    """Distinct squad person ids, neither NULL nor 0, that raw persons does not hold."""
    ids = squad.select("person_id").filter(F.col("person_id").isNotNull() & (F.col("person_id") != 0)).distinct()
    return anti_join_keys(ids, raw_persons.select(F.col("id").alias("person_id"))
                          .filter(F.col("person_id").isNotNull()), ["person_id"])


def person_rows(records: DataFrame) -> DataFrame:
    return _of(records, "persons").select(
        variant_field(R, "$.id", "bigint").alias("id"), variant_field(R, "$.name").alias("name"),
        variant_field(R, "$.firstName").alias("first_name"), variant_field(R, "$.lastName").alias("last_name"),
        variant_field(R, "$.dateOfBirth").cast("date").alias("date_of_birth"),
        variant_field(R, "$.nationality").alias("nationality"), variant_field(R, "$.position").alias("position"),
        variant_field(R, "$.shirtNumber", "bigint").alias("shirt_number"),
        _ts("$.lastUpdated").alias("last_updated"), json_text(R, "$.currentTeam", "null").alias("current_team"),
        *LANDING_ORDER)


def ingest_persons(records: DataFrame, missing: DataFrame, batch_micros: int) -> DataFrame:
    """Landed person details of the missing squad members, earliest response per id."""
    wanted = person_rows(records).join(missing.select(F.col("person_id").alias("id")), "id", "left_semi")
    first = earliest_by_key(wanted, ["id"], LANDING_ORDER)
    return first.select(*[f.name for f in RAW_PERSONS.fields if f.name != "_ingested_at"],
                        stamp(batch_micros).alias("_ingested_at"), F.col("response_id").alias("_response_id"))


def persons_without_details(records: DataFrame, missing: DataFrame) -> DataFrame:
    """Missing squad members that no usable person response covers: skipped, not failed."""
    landed = person_rows(records).select(F.col("id").alias("person_id")).filter(F.col("person_id").isNotNull())
    return missing.join(landed.distinct(), "person_id", "left_anti")


# Competition scope.

def competition_ids(records: DataFrame) -> DataFrame:
    """(competition_code, competition_id) from the latest usable competitions response: per code,
    the id of its last record by ordinal."""
    comps = _of(records, "competitions").select(
        "response_id", "fetched_at", "ordinal", variant_field(R, "$.code").alias("competition_code"),
        variant_field(R, "$.id", "bigint").alias("competition_id"))
    latest = comps.agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    chosen = comps.join(latest, "response_id", "left_semi").filter(F.col("competition_code").isNotNull())
    return chosen.groupBy("competition_code").agg(F.max_by("competition_id", "ordinal").alias("competition_id"))


def discover_seasons(records: DataFrame, min_season: int = MIN_SEASON_YEAR) -> DataFrame:
    """Season start years from ``min_season`` on offered by each competition's latest detail."""
    details = _of(records, "competition").filter(F.col("competition_code").isNotNull())
    latest = details.groupBy("competition_code").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    chosen = details.join(latest, ["competition_code", "response_id"], "left_semi")
    starts = chosen.select("competition_code", F.explode(F.try_variant_get(R, "$.seasons", "array<variant>"))
                           .alias("s")).select("competition_code", variant_field("s", "$.startDate").alias("d"))
    return (starts.filter(F.col("d").isNotNull() & (F.length("d") >= 4))
            .select("competition_code", F.substring("d", 1, 4).cast("long").alias("season_year"))
            .filter(F.col("season_year") >= min_season).distinct())


def ingest_scope(spark: SparkSession, records: DataFrame, codes: Sequence[str] = FREE_PLAN_CODES,
                 competition: str | None = None, season: int | None = None) -> DataFrame:
    """Competition seasons a run ingests: each code with its id and seasons.

    A code without an id yields one row with NULL id and season and ``skipped`` true.  The
    code list is a parameter of the run, so the table it starts from is bounded by it.
    """
    wanted = [competition] if competition else list(codes)
    code_df = spark.createDataFrame([(c,) for c in wanted], "competition_code string")
    resolved = code_df.join(competition_ids(records), "competition_code", "left")
    if season is not None:
        seasons = code_df.select("competition_code", F.lit(season).cast("long").alias("season_year"))
    else:
        seasons = discover_seasons(records).join(code_df, "competition_code", "left_semi")
    known = (resolved.filter(F.col("competition_id").isNotNull()).join(seasons, "competition_code", "inner")
             .select("competition_code", "competition_id", "season_year", F.lit(False).alias("skipped")))
    unknown = resolved.filter(F.col("competition_id").isNull()).select(
        "competition_code", "competition_id", F.lit(None).cast("long").alias("season_year"),
        F.lit(True).alias("skipped"))
    return known.unionByName(unknown)


def _scope_ids(scope: DataFrame) -> DataFrame:
    return scope.filter(~F.col("skipped")).select("competition_code", "competition_id").distinct()


# Snapshot resources keyed by competition season.

STANDINGS_KEY = ["competition_id", "season_year", "matchday", "type"]
SCORERS_KEY = ["competition_id", "season_year", "player_id"]


def standings_candidates(records: DataFrame, scope: DataFrame) -> DataFrame:
    """Every landed standings entry of a resolved code, with its key and landing order."""
    entries = _of(records, "standings").join(_scope_ids(scope), "competition_code", "inner")
    return entries.select(
        "competition_id", "season_year", "matchday", variant_field(R, "$.type").alias("type"),
        variant_field(R, "$.stage").alias("stage"), variant_field(R, "$.group").alias("group"),
        json_text(R, "$.table", "[]").alias("table"), *LANDING_ORDER)


def _entries_of_first_response(cands: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every candidate of its key's earliest response (fetched_at, then response_id)."""
    first = cands.groupBy(*key).agg(F.min_by("response_id", F.struct("fetched_at", "response_id")).alias("_first"))
    first = first.select(*[F.col(k).alias(f"_f_{k}") for k in key], "_first")
    on = [cands[k].eqNullSafe(first[f"_f_{k}"]) for k in key] + [cands["response_id"] == first["_first"]]
    return cands.join(first, on, "left_semi")


def ingest_standings(records: DataFrame, raw_standings: DataFrame, scope: DataFrame, batch_micros: int) -> DataFrame:
    """Entries of keys not stored yet; for a new key every entry of its earliest response, so
    several groups of one type survive.  Keys compare with NULL equal to NULL."""
    chosen = _entries_of_first_response(standings_candidates(records, scope), STANDINGS_KEY)
    new = anti_join_keys(chosen, raw_standings, STANDINGS_KEY, null_safe=True)
    return new.select(*[f.name for f in RAW_STANDINGS.fields if f.name != "_ingested_at"],
                      stamp(batch_micros).alias("_ingested_at"), F.col("response_id").alias("_response_id"))


def scorer_candidates(records: DataFrame, scope: DataFrame) -> DataFrame:
    """Landed scorer entries with a player id, of resolved codes."""
    entries = _of(records, "top_scorers").join(_scope_ids(scope), "competition_code", "inner")
    return (entries.select(
        "competition_id", "season_year", variant_field(R, "$.player.id", "bigint").alias("player_id"),
        variant_field(R, "$.goals", "bigint").alias("goals"), variant_field(R, "$.assists", "bigint").alias("assists"),
        variant_field(R, "$.penalties", "bigint").alias("penalties"),
        json_text(R, "$.player", "null").alias("player"), json_text(R, "$.team", "null").alias("team"),
        *LANDING_ORDER).filter(F.col("player_id").isNotNull()))


def ingest_top_scorers(records: DataFrame, raw_top_scorers: DataFrame, scope: DataFrame,
                       batch_micros: int) -> DataFrame:
    first = earliest_by_key(scorer_candidates(records, scope), SCORERS_KEY, LANDING_ORDER)
    new = anti_join_keys(first, raw_top_scorers, SCORERS_KEY, null_safe=True)
    return new.select(*[f.name for f in RAW_TOP_SCORERS.fields if f.name != "_ingested_at"],
                      stamp(batch_micros).alias("_ingested_at"), F.col("response_id").alias("_response_id"))


# Changed mode: also append a landed record that differs from the latest stored one.

def _changed_rows(cands: DataFrame, stored: DataFrame, key: Sequence[str], compare: dict[str, Column],
                  cand_compare: dict[str, Column]) -> DataFrame:
    """Candidates with no stored row at the key's greatest stamp that equals them on ``compare``.

    Only stored rows of candidate keys are read and canonicalised, and the test is one anti
    join on the key with NULL-safe equality of the compared values.
    """
    relevant = semi_join_keys(stored, cands, key, null_safe=True)
    latest = rows_at_latest(relevant, key).select(
        *[F.col(k).alias(f"_s_{k}") for k in key], *[c.alias(f"_s_{n}") for n, c in compare.items()])
    c = cands.select("*", *[v.alias(f"_c_{n}") for n, v in cand_compare.items()])
    on = [c[k].eqNullSafe(latest[f"_s_{k}"]) for k in key] + [
        c[f"_c_{n}"].eqNullSafe(latest[f"_s_{n}"]) for n in compare]
    return c.join(latest, on, "left_anti").drop(*[f"_c_{n}" for n in cand_compare])


_MATCH_COMPARED_SCALARS = ("status", "utc_date", "matchday", "stage")
_MATCH_COMPARED_JSON = ("score", "goals", "bookings", "substitutions")


def append_changed_matches(records: DataFrame, raw_matches: DataFrame, batch_micros: int) -> DataFrame:
    """New match ids, plus stored ids whose status, kick-off, matchday, stage, score or events
    changed since their latest stored row (JSON compared parsed, NULL equal to NULL)."""
    first = earliest_by_key(match_rows(records).filter(F.col("id").isNotNull()), ["id"], LANDING_ORDER)
    compare = {**{c: F.col(c) for c in _MATCH_COMPARED_SCALARS},
               **{c: canonical_json(c) for c in _MATCH_COMPARED_JSON}}
    changed = _changed_rows(first, raw_matches, ["id"], compare, compare)
    return changed.select(*[f.name for f in RAW_MATCHES.fields if f.name != "_ingested_at"],
                          stamp(batch_micros).alias("_ingested_at"), F.col("response_id").alias("_response_id"))


def append_changed_top_scorers(records: DataFrame, raw_top_scorers: DataFrame, scope: DataFrame,
                               batch_micros: int) -> DataFrame:
    """New scorer keys, plus keys whose goals, assists, penalties or team id changed."""
    first = earliest_by_key(scorer_candidates(records, scope), SCORERS_KEY, LANDING_ORDER)
    team_id = F.get_json_object("team", "$.id").cast("long")
    compare = {"goals": F.col("goals"), "assists": F.col("assists"), "penalties": F.col("penalties"),
               "team_id": team_id}
    changed = _changed_rows(first, raw_top_scorers, SCORERS_KEY, compare, compare)
    return changed.select(*[f.name for f in RAW_TOP_SCORERS.fields if f.name != "_ingested_at"],
                          stamp(batch_micros).alias("_ingested_at"), F.col("response_id").alias("_response_id"))


def _snapshot_set(df: DataFrame, key: Sequence[str]) -> DataFrame:
    item = F.struct(F.col("stage"), F.col("group"), canonical_json("table").alias("t"))
    return df.groupBy(*key).agg(F.array_sort(F.collect_set(item)).alias("_set"))


def append_changed_standings(records: DataFrame, raw_standings: DataFrame, scope: DataFrame,
                             batch_micros: int) -> DataFrame:
    """All entries of a key's earliest landed response when the key is new or their set of
    (stage, group, parsed table) differs from the stored rows at the key's greatest stamp."""
    chosen = _entries_of_first_response(standings_candidates(records, scope), STANDINGS_KEY)
    landed = _snapshot_set(chosen, STANDINGS_KEY)
    keys = chosen.select(*STANDINGS_KEY).distinct()
    stored = raw_standings.join(keys.select(*[F.col(k).alias(f"_k_{k}") for k in STANDINGS_KEY]),
                                [raw_standings[k].eqNullSafe(F.col(f"_k_{k}")) for k in STANDINGS_KEY],
                                "left_semi")
    stored_set = _snapshot_set(rows_at_latest(stored, STANDINGS_KEY), STANDINGS_KEY).select(
        *[F.col(k).alias(f"_s_{k}") for k in STANDINGS_KEY], F.col("_set").alias("_stored_set"))
    same = landed.join(stored_set, [landed[k].eqNullSafe(stored_set[f"_s_{k}"]) for k in STANDINGS_KEY]
                       + [landed["_set"] == stored_set["_stored_set"]], "left_semi").select(*STANDINGS_KEY)
    out = anti_join_keys(chosen, same, STANDINGS_KEY, null_safe=True)
    return out.select(*[f.name for f in RAW_STANDINGS.fields if f.name != "_ingested_at"],
                      stamp(batch_micros).alias("_ingested_at"), F.col("response_id").alias("_response_id"))


# Run summary.

def ingest_summary(responses: DataFrame, rejects: DataFrame, records: DataFrame,
                   appended: Sequence[DataFrame]) -> DataFrame:
    """Per (resource, competition_code, season_year) of the landing table: responses, rejects,
    records, rows appended from them, the rest as existing, and whether anything was skipped."""
    new = None
    for df in appended:
        part = df.select(F.col("_response_id").alias("response_id"))
        new = part if new is None else new.unionByName(part)
    new_counts = new.groupBy("response_id").agg(F.count(F.lit(1)).alias("_new"))
    rec_counts = records.groupBy("response_id").agg(F.count(F.lit(1)).alias("_rec"))
    rej = rejects.select("response_id", F.lit(1).alias("_rej"))
    per = (responses.select("response_id", "resource", "competition_code", "season_year")
           .join(rej, "response_id", "left").join(rec_counts, "response_id", "left")
           .join(new_counts, "response_id", "left"))
    def z(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    out = per.groupBy("resource", "competition_code", "season_year").agg(
        F.count(F.lit(1)).alias("responses"), z("_rej").alias("rejected"), z("_rec").alias("records"),
        z("_new").alias("new_rows"))
    return (out.withColumn("existing", F.col("records") - F.col("new_rows"))
               .withColumn("skipped", F.col("rejected") > 0))
