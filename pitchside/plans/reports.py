"""Reporting queries over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.json import parse_text
from pitchside.operators.ranking import competition_rank, top_k_per_group


def match_results(fct_matches: DataFrame, dim_competitions: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Finished matches with competition and team names, newest first.

    Inner joins: a match whose competition or either team is missing is dropped, and a
    competition stored n times gives n rows.  The dimensions are small and Spark chooses
    broadcast joins from their measured size; no hint forces it.
    """
    m = fct_matches.filter(F.col("status") == "FINISHED")
    c = dim_competitions.select(F.col("competition_id").alias("_cid"), F.col("name").alias("competition_name"),
                                F.col("code").alias("competition_code"))
    h = dim_teams.select(F.col("team_id").alias("_hid"), F.col("name").alias("home_team_name"))
    a = dim_teams.select(F.col("team_id").alias("_aid"), F.col("name").alias("away_team_name"))
    return (m.join(c, m["competition_id"] == c["_cid"], "inner")
             .join(h, m["home_team_id"] == h["_hid"], "inner")
             .join(a, m["away_team_id"] == a["_aid"], "inner")
             .select("match_id", "competition_name", "competition_code", "season_year", "matchday", "stage",
                     "utc_date", "status", "home_team_name", "away_team_name", "home_score_full",
                     "away_score_full", "home_score_half", "away_score_half", "winner")
             .orderBy(F.col("utc_date").desc(), F.col("match_id")))


def standings_report(fct_standings: DataFrame, dim_competitions: DataFrame, dim_teams: DataFrame,
                     matchday: int | None = None) -> DataFrame:
    """League tables per competition season at matchday ``matchday`` or, by default, at the
    greatest non-NULL matchday stored for that competition season, every type."""
    key = ["competition_id", "season_year"]
    if matchday is None:
        latest = (fct_standings.filter(F.col("matchday").isNotNull())
                  .groupBy(*key).agg(F.max("matchday").alias("matchday")))
        rows = fct_standings.join(latest, [*key, "matchday"], "left_semi")
    else:
        rows = fct_standings.filter(F.col("matchday") == F.lit(matchday))
    c = dim_competitions.select(F.col("competition_id").alias("_cid"), F.col("name").alias("competition_name"),
                                F.col("code").alias("competition_code"))
    t = dim_teams.select(F.col("team_id").alias("_tid"), F.col("name").alias("team_name"))
    return (rows.join(c, rows["competition_id"] == c["_cid"], "left")
                .join(t, rows["team_id"] == t["_tid"], "left")
                .select("competition_id", "competition_name", "competition_code", "season_year", "matchday",
                        "type", "position", "team_id", "team_name", "points", "played_games", "won", "drawn",
                        "lost", "goals_for", "goals_against", "goal_difference"))


def top_scorers_report(fct_top_scorers: DataFrame, dim_persons: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Scorers ranked by goals per competition season; equal goals share a rank."""
    ranked = competition_rank(fct_top_scorers, ["competition_id", "season_year"], "goals")
    p = dim_persons.select(F.col("person_id").alias("_pid"), F.col("name").alias("person_name"))
    t = dim_teams.select(F.col("team_id").alias("_tid"), F.col("name").alias("team_name"))
    return (ranked.join(p, ranked["person_id"] == p["_pid"], "left")
                  .join(t, ranked["team_id"] == t["_tid"], "left")
                  .select("competition_id", "season_year", "rank", "person_id", "person_name", "team_id",
                          "team_name", "goals", "assists", "penalties"))


def top_k_scorers(stg_top_scorers: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` leading scorers of each competition season, numbered 1..min(k, n)."""
    top = top_k_per_group(stg_top_scorers, ["competition_id", "season_year"],
                          [F.col("goals").desc_nulls_last(), F.col("person_id").asc_nulls_last()], k)
    return top.select("competition_id", "season_year", F.col("rn").cast("int").alias("rn"), "person_id",
                      "person_name", "team_id", "goals")


def match_detail(fct_matches: DataFrame, fct_match_events: DataFrame, dim_persons: DataFrame) -> DataFrame:
    """One row per event of each match (one row of NULL events for a match without any), with
    the names of the people involved."""
    e = fct_match_events.select(F.col("match_id").alias("_mid"), "event_id", "event_type", "minute", "team_id",
                                "person_id", "detail", "additional_person_id")
    p = dim_persons.select(F.col("person_id").alias("_pid"), F.col("name").alias("person_name"))
    q = dim_persons.select(F.col("person_id").alias("_qid"), F.col("name").alias("additional_person_name"))
    rows = fct_matches.join(e, fct_matches["match_id"] == e["_mid"], "left")
    return (rows.join(p, rows["person_id"] == p["_pid"], "left")
                .join(q, rows["additional_person_id"] == q["_qid"], "left")
                .select("match_id", "utc_date", "status", "home_team_id", "away_team_id", "home_score_full",
                        "away_score_full", "home_score_half", "away_score_half", "event_id", "event_type",
                        "minute", "team_id", "person_id", "person_name", "detail", "additional_person_id",
                        "additional_person_name"))


_REFEREES = "array<struct<id: string, name: string, type: string, nationality: string>>"


def match_referees(current_matches: DataFrame) -> DataFrame:
    """Referee assignments of each match's current row, numbered from 0 within the match."""
    rows = current_matches.select("match_id", F.posexplode(parse_text("referees", _REFEREES)).alias("i", "r"))
    return rows.select("match_id", F.col("i").cast("int").alias("referee_index"),
                       F.col("r.id").cast("long").alias("referee_id"), F.col("r.name").alias("referee_name"),
                       F.col("r.type").alias("role"), F.col("r.nationality").alias("nationality"))


def team_statistics(fct_matches: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Played, won, drawn, lost and goals per team, competition and season from finished matches.

    Each match yields a home and an away side through one ``inline``; outcomes come from
    the scores, not the stored winner.  The grouped sums aggregate partially before the
    shuffle, so a team playing a large share of all matches costs no more than any other.
    """
    m = fct_matches.filter((F.col("status") == "FINISHED") & F.col("home_score_full").isNotNull()
                           & F.col("away_score_full").isNotNull())
    sides = m.select("competition_id", "season_year", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_score_full").alias("gf"),
                 F.col("away_score_full").alias("ga")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_score_full").alias("gf"),
                 F.col("home_score_full").alias("ga")))))
    stats = (sides.filter(F.col("team_id").isNotNull())
             .groupBy("team_id", "competition_id", "season_year")
             .agg(F.count(F.lit(1)).alias("played"),
                  F.count_if(F.col("gf") > F.col("ga")).alias("won"),
                  F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
                  F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
                  F.sum("gf").alias("goals_for"), F.sum("ga").alias("goals_against")))
    t = dim_teams.select(F.col("team_id").alias("_tid"), F.col("name").alias("team_name"))
    return (stats.join(t, stats["team_id"] == t["_tid"], "left")
                 .select("team_id", "team_name", "competition_id", "season_year", "played", "won", "drawn",
                         "lost", "goals_for", "goals_against"))
