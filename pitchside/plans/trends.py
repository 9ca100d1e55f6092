"""Reports on how a season develops: tables by matchday, movements between snapshots, knockout ties
and player statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.json import parse_text
from pitchside.plans import marts, staging
from pitchside.plans.intermediate import event_array

SEASON = ["competition_id", "season_year"]


def standings_by_matchday(fct_matches: DataFrame) -> DataFrame:
    """The league table after every matchday, from the results of finished matches.

    A postponed match counts at its own matchday.  Teams equal in points, goal difference and goals
    share a position.  Matches are summed per team and matchday first; running totals then stand until
    the team's next matchday, so teams that rest stay in the table.
    """
    needed = [*SEASON, "matchday", "home_team_id", "away_team_id", "home_score_full", "away_score_full"]
    m = fct_matches.filter(F.col("status") == "FINISHED").select(*needed).dropna()

    def side(team: str, scored: str, conceded: str) -> Column:
        return F.struct(F.col(f"{team}_team_id").alias("team_id"), F.col(f"{scored}_score_full").alias("gf"),
                        F.col(f"{conceded}_score_full").alias("ga"))

    sides = m.select(*SEASON, "matchday", F.inline(F.array(side("home", "home", "away"), side("away", "away", "home"))))
    sums = sides.groupBy(*SEASON, "team_id", "matchday").agg(
        F.count("*").alias("played_games"), F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"), F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").alias("goals_for"), F.sum("ga").alias("goals_against"))
    by_team = Window.partitionBy(*SEASON, "team_id").orderBy("matchday")
    totals = ["played_games", "won", "drawn", "lost", "goals_for", "goals_against"]
    running = sums.select(*SEASON, "team_id", F.col("matchday").alias("_from"), F.lead("matchday").over(by_team).alias("_until"),
                          *[F.sum(c).over(by_team).alias(c) for c in totals])
    days = m.select(*SEASON, "matchday").distinct()
    standing = (F.col("matchday") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("matchday") < F.col("_until")))
    table = (days.join(running, SEASON).filter(standing)
             .withColumns({"points": 3 * F.col("won") + F.col("drawn"),
                           "goal_difference": F.col("goals_for") - F.col("goals_against")}))
    order = Window.partitionBy(*SEASON, "matchday").orderBy(F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"))
    return table.select(*SEASON, "matchday", "team_id", F.rank().over(order).cast("long").alias("position"), "points",
                        *totals, "goal_difference")


def standings_movement(raw_standings: DataFrame) -> DataFrame:
    """Positions and points each team gained since the matchday stored before.

    Of several stored entries of one matchday the last ingested counts; if several share that time, the
    one with most points, then with the best position.
    """
    team = [*SEASON, "type", "team_id"]
    entries = staging.standings_entries(raw_standings).filter(F.col("matchday").isNotNull() & F.col("team_id").isNotNull())
    last = entries.groupBy(*team, "matchday").agg(F.max(F.struct(
        "_ingested_at", "points", (-F.col("position")).alias("minus_position"))).alias("e"))
    by_day = Window.partitionBy(*team).orderBy("matchday")
    rows = last.select(*team, "matchday", F.col("e.points").alias("points"), (-F.col("e.minus_position")).alias("position"))
    before = {f"previous_{c}": F.lag(c).over(by_day) for c in ("matchday", "position", "points")}
    return rows.withColumns(before).filter(F.col("previous_matchday").isNotNull()).select(
        *team, "matchday", "previous_matchday", "position", "points",
        (F.col("previous_position") - F.col("position")).alias("positions_gained"),
        (F.col("points") - F.col("previous_points")).alias("points_gained"))


def scorer_progress(raw_top_scorers: DataFrame) -> DataFrame:
    """Goals each scorer added since the snapshot that listed them before; negative after a correction."""
    scorer = [*SEASON, "person_id"]
    goals = (raw_top_scorers.filter(F.col("player_id").isNotNull())
             .groupBy(*SEASON, F.col("player_id").alias("person_id"), F.col("_ingested_at").alias("snapshot_at"))
             .agg(F.max("goals").alias("goals")))
    by_time = Window.partitionBy(*scorer).orderBy("snapshot_at")
    rows = goals.withColumns({"previous_at": F.lag("snapshot_at").over(by_time), "_before": F.lag("goals").over(by_time)})
    return rows.filter(F.col("previous_at").isNotNull()).select(
        *scorer, "snapshot_at", "previous_at", "goals", (F.col("goals") - F.col("_before")).alias("goals_added"))


def match_results_by_round(raw_matches: DataFrame) -> DataFrame:
    """Knockout ties with the aggregate score over their legs and the team that is ahead.

    ``team_a_id`` is at home in the first leg.  When the aggregate is level, the winner of the last leg's
    extra time or shoot-out is ahead; without either, nobody is.
    """
    staged = staging.stg_matches(raw_matches, parse_text("score", "duration string")["duration"].alias("duration"))
    home, away = F.col("home_team_id"), F.col("away_team_id")
    legs = marts.current_matches(staged).filter(
        (F.col("status") == "FINISHED") & F.col("matchday").isNull() & (home != away)
        & F.col("home_score_full").isNotNull() & F.col("away_score_full").isNotNull())
    low_home = home < away
    order = F.struct(F.col("utc_date").isNull().alias("undated"), "utc_date", "match_id")
    decided = F.when(F.col("duration") != "REGULAR", F.when(F.col("winner") == "HOME_TEAM", home).when(F.col("winner") == "AWAY_TEAM", away))
    ties = legs.groupBy(*SEASON, "stage", F.least(home, away).alias("low"), F.greatest(home, away).alias("high")).agg(
        F.count("*").alias("legs"), F.min_by(home, order).alias("team_a_id"),
        F.sum(F.when(low_home, F.col("home_score_full")).otherwise(F.col("away_score_full"))).alias("low_goals"),
        F.sum(F.when(low_home, F.col("away_score_full")).otherwise(F.col("home_score_full"))).alias("high_goals"),
        F.max_by(F.struct(decided.alias("team")), order).alias("last_leg"))
    low_first = F.col("team_a_id") == F.col("low")
    ahead = (F.when(F.col("low_goals") > F.col("high_goals"), F.col("low"))
             .when(F.col("low_goals") < F.col("high_goals"), F.col("high")).otherwise(F.col("last_leg.team")))

    def pick(first: str, second: str) -> Column:
        return F.when(low_first, F.col(first)).otherwise(F.col(second))

    return ties.select(*SEASON, "stage", "team_a_id", pick("high", "low").alias("team_b_id"), "legs",
                       pick("low_goals", "high_goals").alias("team_a_goals"), pick("high_goals", "low_goals").alias("team_b_goals"),
                       ahead.alias("ahead_team_id"))


def player_season_statistics(current_matches: DataFrame, dim_persons: DataFrame) -> DataFrame:
    """Goals, assists, cards and substitutions per player and competition season, from match events.

    Events come straight from each match's current row, which holds its competition and season, so no
    join is needed; counts aggregate before the shuffle.
    """
    events = current_matches.select(*SEASON, F.inline(event_array()))
    roles = events.select(*SEASON, "event_type", "detail", F.posexplode(F.array("person_id", "additional_person_id")).alias("role", "person_id"))

    def count(kind: str, role: int, condition: Column | None = None) -> Column:
        of_kind = (F.col("event_type") == kind) & (F.col("role") == role)
        return F.count_if(of_kind if condition is None else of_kind & condition)

    detail = F.col("detail")
    stats = roles.filter(F.col("person_id").isNotNull()).groupBy("person_id", *SEASON).agg(
        count("GOAL", 0, ~detail.eqNullSafe("OWN")).alias("goals"), count("GOAL", 0, detail == "PENALTY").alias("penalties"),
        count("GOAL", 0, detail == "OWN").alias("own_goals"), count("GOAL", 1).alias("assists"),
        count("BOOKING", 0, detail == "YELLOW").alias("yellow_cards"),
        count("BOOKING", 0, detail.isin("RED", "YELLOW_RED")).alias("red_cards"),
        count("SUBSTITUTION", 0).alias("subbed_on"), count("SUBSTITUTION", 1).alias("subbed_off"))
    names = dim_persons.filter(F.col("person_id").isNotNull()).select("person_id", F.col("name").alias("person_name"))
    return stats.join(names, "person_id", "left").select("person_id", "person_name", *stats.columns[1:])


def club_history(raw_persons: DataFrame) -> DataFrame:
    """The club of each player over time, one row for each period at one club or without any.

    A period starts at the ingest that first shows the club and ends where the next one starts.  Rows of one
    ingest are reduced to one before the shuffle, so repeated rows add nothing to a player's window.
    """
    staged = staging.stg_persons(raw_persons).filter(F.col("person_id").isNotNull())
    seen = staged.groupBy("person_id", F.col("_ingested_at").alias("valid_from")).agg(F.max("current_team_id").alias("team_id"))
    by_time = Window.partitionBy("person_id").orderBy("valid_from")
    moved = ~F.lag("team_id").over(by_time).eqNullSafe(F.col("team_id")) | (F.row_number().over(by_time) == 1)
    return seen.withColumn("_moved", moved).filter("_moved").select(
        "person_id", F.row_number().over(by_time).alias("period"), "team_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))
