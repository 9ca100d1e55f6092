"""Staging models: typed, flattened views of the raw tables.

Each is lazy.  JSON text is parsed once per column with a schema holding only the paths
read, leaves as strings, then cast under ANSI rules (bad integer or date text fails the
query).  Only the two snapshot tables are deduplicated here, keeping the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.json import parse_text
from pitchside.functions.keys import season_year_of
from pitchside.operators.dedup import latest_by_key


def stg_areas(raw_areas: DataFrame) -> DataFrame:
    parent = parse_text("parent_area", "id string, name string")
    return raw_areas.select(
        F.col("id").alias("area_id"), "name", "code",
        parent["id"].cast("long").alias("parent_area_id"),
        parent["name"].alias("parent_area_name"),
        "_ingested_at")


def stg_competitions(raw_competitions: DataFrame) -> DataFrame:
    area = parse_text("area", "id string, name string")
    season = parse_text("current_season", "id string, startDate string, endDate string")
    return raw_competitions.select(
        F.col("id").alias("competition_id"), "name", "code", "type",
        area["id"].cast("long").alias("area_id"), area["name"].alias("area_name"),
        season["id"].cast("long").alias("current_season_id"),
        season["startDate"].cast("date").alias("current_season_start_date"),
        season["endDate"].cast("date").alias("current_season_end_date"),
        "last_updated", "_ingested_at")


_TEAM = "id string, name string"
_SCORE = "winner string, fullTime struct<home: string, away: string>, halfTime struct<home: string, away: string>"


def stg_matches(raw_matches: DataFrame, *extra: Column) -> DataFrame:
    """One row per raw match row; re-stored ids and repeated rows stay.  ``extra`` columns go last."""
    comp = parse_text("competition", "id string, code string")
    season = parse_text("season", "startDate string")
    home, away = parse_text("home_team", _TEAM), parse_text("away_team", _TEAM)
    score = parse_text("score", _SCORE)
    return raw_matches.select(
        F.col("id").alias("match_id"),
        comp["id"].cast("long").alias("competition_id"),
        comp["code"].alias("competition_code"),
        season["startDate"].cast("date").alias("season_start_date"),
        season_year_of(season["startDate"]).alias("season_year"),
        "matchday", "stage", "status", "utc_date",
        home["id"].cast("long").alias("home_team_id"), home["name"].alias("home_team_name"),
        away["id"].cast("long").alias("away_team_id"), away["name"].alias("away_team_name"),
        score["fullTime"]["home"].cast("long").alias("home_score_full"),
        score["fullTime"]["away"].cast("long").alias("away_score_full"),
        score["halfTime"]["home"].cast("long").alias("home_score_half"),
        score["halfTime"]["away"].cast("long").alias("away_score_half"),
        score["winner"].alias("winner"),
        "goals", "bookings", "substitutions", "referees", "_ingested_at", *extra)


def stg_teams(raw_teams: DataFrame) -> DataFrame:
    area = parse_text("area", "id string, name string")
    return raw_teams.select(
        F.col("id").alias("team_id"), "name", "short_name", "tla",
        area["id"].cast("long").alias("area_id"), area["name"].alias("area_name"),
        "founded", "club_colors", "venue", "last_updated", "_ingested_at")


def stg_persons(raw_persons: DataFrame) -> DataFrame:
    team = parse_text("current_team", "id string")
    return raw_persons.select(
        F.col("id").alias("person_id"), "name", "first_name", "last_name", "date_of_birth",
        "nationality", "position", team["id"].cast("long").alias("current_team_id"),
        "last_updated", "_ingested_at")


STANDINGS_KEY = ["competition_id", "season_year", "matchday", "type", "team_id"]
_TABLE_ROW = ("array<struct<position: string, team: struct<id: string, name: string>, "
              "playedGames: string, won: string, draw: string, lost: string, points: string, "
              "goalsFor: string, goalsAgainst: string, goalDifference: string>>")


def standings_entries(raw_standings: DataFrame) -> DataFrame:
    """Every team row of every stored standings table, before deduplication."""
    rows = raw_standings.select(
        "competition_id", "season_year", "matchday", "type", "stage", "group", "_ingested_at",
        F.explode(parse_text("table", _TABLE_ROW)).alias("t"))
    t = F.col("t")
    return rows.select(
        "competition_id", "season_year", "matchday", "type", "stage", "group",
        t["position"].cast("long").alias("position"),
        t["team"]["id"].cast("long").alias("team_id"),
        t["team"]["name"].alias("team_name"),
        t["points"].cast("long").alias("points"),
        t["playedGames"].cast("long").alias("played_games"),
        t["won"].cast("long").alias("won"),
        t["draw"].cast("long").alias("drawn"),
        t["lost"].cast("long").alias("lost"),
        t["goalsFor"].cast("long").alias("goals_for"),
        t["goalsAgainst"].cast("long").alias("goals_against"),
        t["goalDifference"].cast("long").alias("goal_difference"),
        "_ingested_at")


def stg_standings(raw_standings: DataFrame) -> DataFrame:
    """Latest stored row per (competition, season, matchday, type, team), NULLs equal."""
    return latest_by_key(standings_entries(raw_standings), STANDINGS_KEY)


SCORERS_KEY = ["competition_id", "season_year", "person_id"]


def stg_top_scorers(raw_top_scorers: DataFrame) -> DataFrame:
    """Latest stored row per (competition, season, player), NULLs equal.

    The key is a stored column, so rows are deduplicated before their JSON is parsed.
    """
    latest = latest_by_key(raw_top_scorers, ["competition_id", "season_year", "player_id"])
    player = parse_text("player", "name string")
    team = parse_text("team", "id string, name string")
    return latest.select(
        "competition_id", "season_year", F.col("player_id").alias("person_id"),
        player["name"].alias("person_name"),
        team["id"].cast("long").alias("team_id"), team["name"].alias("team_name"),
        "goals", "assists", "penalties", "_ingested_at")
