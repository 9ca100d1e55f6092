"""Schemas of the landing table, the seven raw tables and the marts, plus the enumerations
the data-quality checks accept.

Every raw column is nullable; nested API values are stored as JSON text.  All 64-bit
integers are ``LongType`` and every instant is a UTC ``TimestampType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, TS, D = T.LongType(), T.StringType(), T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


API_RESPONSES = _struct(
    ("response_id", L), ("resource", S), ("competition_code", S), ("season_year", L),
    ("fetched_at", TS), ("body", S),
)

# The latest record of a match that one batch of landed responses brought.
MATCH_STATES = _struct(
    ("match_id", L), ("competition_code", S), ("season_year", L), ("status", S), ("utc_date", TS),
    ("home_team_id", L), ("away_team_id", L), ("home_score_full", L), ("away_score_full", L), ("winner", S),
    ("fetched_at", TS), ("response_id", L), ("ordinal", T.IntegerType()),
)

RAW_AREAS = _struct(
    ("id", L), ("name", S), ("code", S), ("parent_area", S), ("child_areas", S), ("_ingested_at", TS),
)

RAW_COMPETITIONS = _struct(
    ("id", L), ("name", S), ("code", S), ("type", S), ("emblem", S), ("last_updated", TS),
    ("area", S), ("seasons", S), ("current_season", S), ("_ingested_at", TS),
)

RAW_MATCHES = _struct(
    ("id", L), ("utc_date", TS), ("status", S), ("matchday", L), ("stage", S), ("last_updated", TS),
    ("attendance", L), ("venue", S), ("area", S), ("competition", S), ("season", S),
    ("home_team", S), ("away_team", S), ("score", S), ("goals", S), ("bookings", S),
    ("substitutions", S), ("penalties", S), ("referees", S), ("odds", S), ("_ingested_at", TS),
)

RAW_TEAMS = _struct(
    ("id", L), ("name", S), ("short_name", S), ("tla", S), ("address", S), ("website", S),
    ("founded", L), ("club_colors", S), ("venue", S), ("last_updated", TS), ("area", S),
    ("coach", S), ("running_competitions", S), ("squad", S), ("staff", S), ("_ingested_at", TS),
)

RAW_PERSONS = _struct(
    ("id", L), ("name", S), ("first_name", S), ("last_name", S), ("date_of_birth", D),
    ("nationality", S), ("position", S), ("shirt_number", L), ("last_updated", TS),
    ("current_team", S), ("_ingested_at", TS),
)

RAW_STANDINGS = _struct(
    ("competition_id", L), ("season_year", L), ("matchday", L), ("type", S), ("stage", S),
    ("group", S), ("table", S), ("_ingested_at", TS),
)

RAW_TOP_SCORERS = _struct(
    ("competition_id", L), ("season_year", L), ("player_id", L), ("goals", L), ("assists", L),
    ("penalties", L), ("player", S), ("team", S), ("_ingested_at", TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_areas": RAW_AREAS,
    "raw_competitions": RAW_COMPETITIONS,
    "raw_matches": RAW_MATCHES,
    "raw_teams": RAW_TEAMS,
    "raw_persons": RAW_PERSONS,
    "raw_standings": RAW_STANDINGS,
    "raw_top_scorers": RAW_TOP_SCORERS,
}

TABLE_SCHEMAS: dict[str, T.StructType] = {"api_responses": API_RESPONSES, "next_responses": API_RESPONSES,
                                          "raw_cup_matches": RAW_MATCHES, **RAW_SCHEMAS}

# Column that decides the day partition of each raw table: kick-off for matches, ingest time otherwise.
PARTITION_SOURCE = {name: "_ingested_at" for name in RAW_SCHEMAS} | {"raw_matches": "utc_date"}

# Columns whose values cluster each raw table's files (rows are sorted by them within a partition).
CLUSTER_KEYS = {
    "raw_areas": ["id"], "raw_competitions": ["id"], "raw_teams": ["id"], "raw_persons": ["id"],
    "raw_matches": ["id", "status"],
    "raw_standings": ["competition_id", "season_year", "matchday", "type"],
    "raw_top_scorers": ["competition_id", "season_year", "player_id"],
}

# Competition codes of the API's free plan, the only ones ingested.
FREE_PLAN_CODES = ("PL", "ELC", "BL1", "PD", "SA", "FL1", "DED", "PPL", "BSA", "CL", "EC", "WC")

# Seasons that start before this year are not ingested.
MIN_SEASON_YEAR = 2022

# Accepted values of the enumerated columns, as the quality checks declare them.
COMPETITION_TYPES = ("LEAGUE", "CUP")
MATCH_STATUSES = ("SCHEDULED", "LIVE", "IN_PLAY", "PAUSED", "FINISHED", "POSTPONED", "SUSPENDED",
                  "CANCELLED", "AWARDED", "TIMED")
MATCH_STAGES = ("GROUP_STAGE", "LAST_16", "QUARTER_FINALS", "SEMI_FINALS", "THIRD_PLACE", "FINAL",
                "REGULAR_SEASON", "PLAYOFFS", "LEAGUE_STAGE", "LAST_32")
MATCH_WINNERS = ("HOME_TEAM", "AWAY_TEAM", "DRAW")
PLAYER_POSITIONS = ("Goalkeeper",
                    "Defence", "Centre-Back", "Right-Back", "Left-Back",
                    "Midfield", "Central Midfield", "Defensive Midfield", "Attacking Midfield",
                    "Left Midfield", "Right Midfield",
                    "Offence", "Centre-Forward", "Right Winger", "Left Winger")
STANDING_TYPES = ("TOTAL", "HOME", "AWAY")
EVENT_TYPES = ("GOAL", "BOOKING", "SUBSTITUTION")

# Published mart contracts: column, type and whether the contract allows NULL.
# Team ids of a match stay nullable: knockout fixtures are published before their teams are known.
MART_CONTRACTS: dict[str, list[tuple[str, str, bool]]] = {
    "dim_areas": [("area_id", "bigint", False), ("name", "string", False), ("code", "string", True),
                  ("parent_area_id", "bigint", True)],
    "dim_competitions": [("competition_id", "bigint", False), ("name", "string", False),
                         ("code", "string", False), ("type", "string", False),
                         ("area_id", "bigint", False), ("area_name", "string", False)],
    "dim_teams": [("team_id", "bigint", False), ("name", "string", False), ("short_name", "string", True),
                  ("tla", "string", True), ("area_id", "bigint", True), ("founded", "bigint", True),
                  ("club_colors", "string", True), ("venue", "string", True)],
    "dim_persons": [("person_id", "bigint", False), ("name", "string", False),
                    ("date_of_birth", "date", True), ("nationality", "string", True),
                    ("position", "string", True)],
    "dim_seasons": [("season_key", "string", False), ("competition_id", "bigint", False),
                    ("season_year", "bigint", False), ("start_date", "date", True),
                    ("end_date", "date", True)],
    "fct_matches": [("match_id", "bigint", False), ("competition_id", "bigint", False),
                    ("season_year", "bigint", False), ("matchday", "bigint", True),
                    ("stage", "string", False), ("status", "string", False),
                    ("utc_date", "timestamp", False), ("home_team_id", "bigint", True),
                    ("away_team_id", "bigint", True), ("home_score_full", "bigint", True),
                    ("away_score_full", "bigint", True), ("home_score_half", "bigint", True),
                    ("away_score_half", "bigint", True), ("winner", "string", True)],
    "fct_standings": [("standing_id", "string", False), ("competition_id", "bigint", False),
                      ("season_year", "bigint", False), ("matchday", "bigint", False),
                      ("type", "string", False), ("team_id", "bigint", False),
                      ("position", "bigint", False), ("points", "bigint", False),
                      ("played_games", "bigint", False), ("won", "bigint", False),
                      ("drawn", "bigint", False), ("lost", "bigint", False),
                      ("goals_for", "bigint", False), ("goals_against", "bigint", False),
                      ("goal_difference", "bigint", False)],
    "fct_top_scorers": [("scorer_id", "string", False), ("competition_id", "bigint", False),
                        ("season_year", "bigint", False), ("person_id", "bigint", False),
                        ("team_id", "bigint", True), ("goals", "bigint", False),
                        ("assists", "bigint", True), ("penalties", "bigint", True)],
    "fct_match_events": [("event_id", "string", False), ("match_id", "bigint", False),
                         ("event_type", "string", False), ("minute", "bigint", True),
                         ("person_id", "bigint", True), ("team_id", "bigint", True),
                         ("detail", "string", True), ("additional_person_id", "bigint", True)],
}

# Declared foreign keys of the marts: (child table, child column, parent table, parent column).
MART_RELATIONSHIPS = [
    ("dim_competitions", "area_id", "dim_areas", "area_id"),
    ("dim_teams", "area_id", "dim_areas", "area_id"),
    ("fct_matches", "competition_id", "dim_competitions", "competition_id"),
    ("fct_standings", "competition_id", "dim_competitions", "competition_id"),
    ("fct_matches", "home_team_id", "dim_teams", "team_id"),
    ("fct_matches", "away_team_id", "dim_teams", "team_id"),
    ("fct_standings", "team_id", "dim_teams", "team_id"),
    ("fct_top_scorers", "team_id", "dim_teams", "team_id"),
    ("fct_match_events", "team_id", "dim_teams", "team_id"),
    ("fct_top_scorers", "person_id", "dim_persons", "person_id"),
    ("fct_match_events", "person_id", "dim_persons", "person_id"),
    ("fct_match_events", "match_id", "fct_matches", "match_id"),
]
