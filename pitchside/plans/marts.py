"""Dimensions and facts of the star schema, as full builds from the staging models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.keys import season_key, surrogate_key
from pitchside.operators.dedup import latest_by_key
from pitchside.plans.intermediate import int_match_events


def dim_areas(stg_areas: DataFrame) -> DataFrame:
    """Distinct (area_id, name, code, parent_area_id) rows; two spellings of one id stay apart."""
    return stg_areas.select("area_id", "name", "code", "parent_area_id").distinct()


def dim_competitions(stg_competitions: DataFrame) -> DataFrame:
    return stg_competitions.select("competition_id", "name", "code", "type", "area_id", "area_name")


def dim_teams(stg_teams: DataFrame) -> DataFrame:
    """Latest stored state of each team (a NULL id forms one group)."""
    return latest_by_key(stg_teams, ["team_id"]).select(
        "team_id", "name", "short_name", "tla", "area_id", "founded", "club_colors", "venue")


def dim_persons(stg_persons: DataFrame) -> DataFrame:
    """Latest stored state of each person (a NULL id forms one group)."""
    return latest_by_key(stg_persons, ["person_id"]).select(
        "person_id", "name", "date_of_birth", "nationality", "position")


def dim_seasons(competition_seasons: DataFrame) -> DataFrame:
    return competition_seasons.select(
        season_key("competition_code", "season_year").alias("season_key"),
        "competition_id", "season_year",
        F.col("season_start_date").alias("start_date"), F.col("season_end_date").alias("end_date"))


FCT_MATCHES_COLUMNS = ["match_id", "competition_id", "season_year", "matchday", "stage", "status",
                       "utc_date", "home_team_id", "away_team_id", "home_score_full", "away_score_full",
                       "home_score_half", "away_score_half", "winner"]


def current_matches(stg_matches: DataFrame) -> DataFrame:
    """The stg_matches row each match id currently stands at: its latest stored row.

    The match fact, the event fact and the referee report all read this one choice.
    """
    return latest_by_key(stg_matches.filter(F.col("match_id").isNotNull()), ["match_id"])


def fct_matches(stg_matches: DataFrame, keep_ingested_at: bool = False) -> DataFrame:
    """The current row of each match, chosen without reading the event and referee texts.

    Those come after all columns of the fact, so they never decide which of its values win a tie.
    """
    cols = FCT_MATCHES_COLUMNS + (["_ingested_at"] if keep_ingested_at else [])
    short = stg_matches.columns[:stg_matches.columns.index("winner") + 1]
    return current_matches(stg_matches.select(*short, "_ingested_at")).select(*cols)


FCT_STANDINGS_COLUMNS = ["standing_id", "competition_id", "season_year", "matchday", "type", "team_id",
                         "position", "points", "played_games", "won", "drawn", "lost", "goals_for",
                         "goals_against", "goal_difference"]


def fct_standings(stg_standings: DataFrame, keep_ingested_at: bool = False) -> DataFrame:
    cols = FCT_STANDINGS_COLUMNS[1:] + (["_ingested_at"] if keep_ingested_at else [])
    return stg_standings.select(
        surrogate_key("competition_id", "season_year", "matchday", "type", "team_id").alias("standing_id"),
        *cols)


FCT_TOP_SCORERS_COLUMNS = ["scorer_id", "competition_id", "season_year", "person_id", "team_id", "goals",
                           "assists", "penalties"]


def fct_top_scorers(stg_top_scorers: DataFrame, keep_ingested_at: bool = False) -> DataFrame:
    cols = FCT_TOP_SCORERS_COLUMNS[1:] + (["_ingested_at"] if keep_ingested_at else [])
    return stg_top_scorers.select(
        surrogate_key("competition_id", "season_year", "person_id").alias("scorer_id"), *cols)


def fct_match_events(stg_matches: DataFrame, keep_ingested_at: bool = False) -> DataFrame:
    """Events of each match's current row; identical events keep their shared id."""
    cur = current_matches(stg_matches)
    cols = ["match_id", "goals", "bookings", "substitutions"] + (["_ingested_at"] if keep_ingested_at else [])
    return int_match_events(cur.select(*cols), keep_ingested_at)
