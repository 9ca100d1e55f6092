"""What is stored of each season on offer, and what has to be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.plans import ingest
from pitchside.sources import landing

SEASON = ["competition_id", "season_year"]


def backfill_coverage(scope: DataFrame, fct_matches: DataFrame, raw_teams: DataFrame, raw_standings: DataFrame,
                      raw_top_scorers: DataFrame) -> DataFrame:
    """Stored matches, teams, standings and scorers of every season in ``scope``, and what is missing.

    Everything is counted per season before it joins the scope, which has one row per season.
    """
    played = fct_matches.groupBy(*SEASON).agg(F.count("*").alias("matches"), F.count_if(F.col("status") == "FINISHED").alias("finished"))
    sides = fct_matches.select(*SEASON, F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    known = raw_teams.filter(F.col("id").isNotNull()).select(F.col("id").alias("team_id"), F.lit(True).alias("known")).distinct()
    teams = (sides.filter(F.col("team_id").isNotNull()).distinct().join(known, "team_id", "left")
             .groupBy(*SEASON).agg(F.count("*").alias("teams"), F.count_if(F.col("known").isNull()).alias("teams_missing")))
    tables = raw_standings.groupBy(*SEASON).agg(F.count_distinct("matchday").alias("standing_matchdays"))
    scorers = raw_top_scorers.groupBy(*SEASON).agg(F.count_distinct("player_id").alias("scorers"))
    rows = scope.select("competition_code", *SEASON)
    for counts in (played, teams, tables, scorers):
        rows = rows.join(counts, SEASON, "left")
    names = ["matches", "finished", "teams", "teams_missing", "standing_matchdays", "scorers"]
    lacking = {"matches": F.col("matches") == 0, "standings": F.col("standing_matchdays") == 0,
               "top_scorers": F.col("scorers") == 0, "teams": F.col("teams_missing") > 0}
    missing = F.concat_ws(",", *[F.when(c, F.lit(n)) for n, c in lacking.items()])
    return rows.fillna(0, names).select("competition_code", *SEASON, *names, missing.alias("missing"))


def refetch_plan(responses: DataFrame, records: DataFrame, raw_persons: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Requests to make again, with the reason for each.

    ``rejected``: scopes whose last response was unusable.  ``missing_person``: squad members without details.
    ``overdue``: seasons with matches that should have been played by the time of the newest response.
    """
    scope = ["resource", "competition_code", "season_year"]
    bad = F.col("reason").isNotNull()
    answers = landing.parse_responses(responses).filter(F.col("resource") != "persons").groupBy(*scope).agg(
        F.count_if(bad).alias("items"), F.max(F.when(bad, F.col("fetched_at"))).alias("rejected_at"),
        F.max(F.when(~bad, F.col("fetched_at"))).alias("answered_at"))
    no_person = F.lit(None).cast("long").alias("person_id")
    rejected = answers.filter((F.col("items") > 0) & (F.col("answered_at").isNull() | (F.col("answered_at") <= F.col("rejected_at"))))
    missing = ingest.persons_without_details(records, ingest.missing_persons(ingest.squad_members(records), raw_persons))
    now = responses.agg(F.max("fetched_at")).scalar()
    overdue = (current_matches.filter(F.col("status").isin("SCHEDULED", "TIMED") & (F.col("utc_date") < now))
               .groupBy("competition_code", "season_year").agg(F.count("*").alias("items")))
    return (rejected.select(F.lit("rejected").alias("reason"), *scope, no_person, "items")
            .unionByName(missing.select(F.lit("missing_person").alias("reason"), F.lit("persons").alias("resource"),
                                        F.lit(None).cast("string").alias("competition_code"), F.lit(None).cast("long").alias("season_year"),
                                        "person_id", F.lit(1).cast("long").alias("items")))
            .unionByName(overdue.select(F.lit("overdue").alias("reason"), F.lit("matches").alias("resource"),
                                        "competition_code", "season_year", no_person, "items")))
