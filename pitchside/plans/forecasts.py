"""What past results say about teams: features of every match, ratings of a season, and title chances."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEASON = ["competition_id", "season_year"]

# Simulated ends of a season.  The standard error of a chance is at most 0.0025.
RUNS, RUNS_AT_ONCE = 40_000, 2_000


def _fixtures(fct_matches: DataFrame) -> DataFrame:
    """Matches between two known, different teams, with ``outcome`` (HOME, AWAY or DRAW) where played."""
    home, away = F.col("home_score_full"), F.col("away_score_full")
    outcome = F.when((F.col("status") == "FINISHED") & home.isNotNull() & away.isNotNull(),
                     F.when(home > away, "HOME").when(home < away, "AWAY").otherwise("DRAW"))
    return fct_matches.filter(F.col("home_team_id") != F.col("away_team_id")).withColumn("outcome", outcome)


def _sides(matches: DataFrame, *columns: str | Column) -> DataFrame:
    """Two rows for each match, one seen from each team: its goals and those of the other team."""
    def side(team: str, other: str) -> Column:
        return F.struct(F.lit(team).alias("side"), F.col(f"{team}_team_id").alias("team_id"),
                        F.col(f"{team}_score_full").alias("scored"), F.col(f"{other}_score_full").alias("conceded"))

    points = F.when(F.col("scored") > F.col("conceded"), 3).when(F.col("scored") == F.col("conceded"), 1).otherwise(0)
    return matches.select(*columns, F.inline(F.array(side("home", "away"), side("away", "home")))).withColumn("points", points)


def match_features(fct_matches: DataFrame) -> DataFrame:
    """The form, rest and earlier meetings of both teams of every dated match, as known before kick-off.

    Only matches played at an earlier time count, in any competition; one at the same instant does not.
    Each played match carries its team's form up to and including itself, so a later match looks up one row
    instead of gathering the team's past.  A window holds one team's or one pair's matches as narrow rows,
    sorted on disk where they don't fit in memory.
    """
    low, high = F.least("home_team_id", "away_team_id"), F.greatest("home_team_id", "away_team_id")
    m = _fixtures(fct_matches).filter(F.col("utc_date").isNotNull()).withColumns({
        "at": F.unix_micros("utc_date"), "low_id": low, "high_id": high,
        "winner_id": F.when(F.col("outcome") == "HOME", F.col("home_team_id")).when(F.col("outcome") == "AWAY", F.col("away_team_id"))})
    met = Window.partitionBy("low_id", "high_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    m = m.withColumns({"meetings": F.count("outcome").over(met),
                       "low_wins": F.count_if(F.col("winner_id") == F.col("low_id")).over(met),
                       "high_wins": F.count_if(F.col("winner_id") == F.col("high_id")).over(met)})
    home_wins = F.when(F.col("home_team_id") == F.col("low_id"), F.col("low_wins")).otherwise(F.col("high_wins"))

    # Placed by team once; both windows below can use that.
    sides = _sides(m, "match_id", "at", "outcome", "meetings", home_wins.alias("home_team_wins")).repartition("team_id")
    played = sides.withColumn("played", F.col("outcome").isNotNull())
    so_far = Window.partitionBy("team_id", "played").orderBy("at", "match_id")
    five = so_far.rowsBetween(-4, Window.currentRow)
    form = F.struct("at", "match_id", F.row_number().over(so_far).cast("long").alias("played"),
                    *[F.sum(c).over(five).alias(f"{c}5") for c in ("points", "scored", "conceded")])
    before = Window.partitionBy("team_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last = (played.withColumn("form", form).withColumn("form", F.when(F.col("played"), F.col("form")))
            .withColumn("past", F.max("form").over(before)))
    rest = F.floor((F.col("at") - F.col("past.at")) / F.lit(3_600_000_000))
    values = F.struct(*[F.coalesce(f"past.{c}", F.lit(0).cast("long")).alias(c) for c in ("played", "points5", "scored5", "conceded5")],
                      rest.alias("rest_hours"))
    both = last.select("match_id", "outcome", "meetings", "home_team_wins", "side", values.alias("values")).groupBy("match_id").agg(
        *[F.max(F.when(F.col("side") == side, F.col("values"))).alias(side) for side in ("home", "away")],
        *[F.max(c).alias(c) for c in ("meetings", "home_team_wins", "outcome")])
    return both.select("match_id", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("home", "away")
                                     for c in ("played", "points5", "scored5", "conceded5", "rest_hours")],
                       "meetings", "home_team_wins", "outcome")


def _rate(season: pd.DataFrame) -> pd.DataFrame:
    """Solve the ratings of one season by conjugate gradients, all its groups at once."""
    teams, ends = np.unique(season[["low_id", "high_id"]].to_numpy(), return_inverse=True)
    low, high = ends.reshape(-1, 2).T
    n, games, goals = len(teams), season["games"].to_numpy(float), season["goals"].to_numpy(float)

    def per_team(at_low: np.ndarray, at_high: np.ndarray) -> np.ndarray:
        return np.bincount(low, at_low, n) + np.bincount(high, at_high, n)

    group, before = np.arange(n), None
    while not np.array_equal(group, before):
        before, least = group.copy(), np.minimum(group[low], group[high])
        np.minimum.at(group, low, least)
        np.minimum.at(group, high, least)
        group = group[group]

    rating, rest = np.zeros(n), per_team(goals, -goals)
    step, size = rest, rest @ rest
    for _ in range(20 * n):
        if np.abs(rest).max() < 1e-10:
            break
        gap = games * (step[low] - step[high])
        change = per_team(gap, -gap)
        length = size / (step @ change)
        rating, rest = rating + length * step, rest - length * change
        size, last = rest @ rest, size
        step = rest + size / last * step
    mean = np.bincount(group, rating, n)[group] / np.bincount(group, minlength=n)[group]
    return pd.DataFrame({"season_year": season["season_year"].iloc[0], "team_id": teams, "group_id": teams[group],
                         "matches": per_team(games, games).astype("int64"), "rating": 100 + rating - mean})


def team_strength(fct_matches: DataFrame) -> DataFrame:
    """Ratings of all teams of a season: a team stands above its opponents by its mean goal difference.

    Teams that no chain of matches connects are rated apart, each group around 100.  Matches are summed for
    each pair of teams before they move.  One task then solves a season from three numbers for each pair that
    met, so its memory grows with the fixtures of one season and not with the seasons stored.
    """
    m = _fixtures(fct_matches).filter(F.col("outcome").isNotNull() & F.col("season_year").isNotNull())
    low, high = F.least("home_team_id", "away_team_id"), F.greatest("home_team_id", "away_team_id")
    lead = F.col("home_score_full") - F.col("away_score_full")
    pairs = m.groupBy("season_year", low.alias("low_id"), high.alias("high_id")).agg(
        F.count("*").alias("games"), F.sum(F.when(F.col("home_team_id") == low, lead).otherwise(-lead)).alias("goals"))
    return pairs.groupBy("season_year").applyInPandas(
        _rate, "season_year long, team_id long, group_id long, matches long, rating double")


def _title_chances(key: tuple, teams: pd.DataFrame, matches: pd.DataFrame) -> pd.DataFrame:
    """Play the open matches of one season many times and share each title among the teams level at the top."""
    teams, matches = teams.sort_values("team_id"), matches.sort_values("match_id")
    home, away = (np.searchsorted(teams["team_id"], matches[f"{side}_team_id"]) for side in ("home", "away"))
    # Seeded by the season, so that a repeated task gives the same chances.
    rng, titles = np.random.default_rng([abs(int(k)) for k in key]), np.zeros(len(teams))
    for _ in range(RUNS // RUNS_AT_ONCE):
        points = np.repeat(teams["points"].to_numpy()[:, None], RUNS_AT_ONCE, axis=1)
        for h, a, home_share, away_share in zip(home, away, matches["home_share"], matches["away_share"]):
            draw = rng.random(RUNS_AT_ONCE)
            home_win, away_win = draw < home_share, draw >= 1 - away_share
            points[h] += np.where(home_win, 3, np.where(away_win, 0, 1))
            points[a] += np.where(away_win, 3, np.where(home_win, 0, 1))
        top = points == points.max(axis=0)
        titles += (top / top.sum(axis=0)).sum(axis=1)
    return teams.assign(title_chance=titles / RUNS)


def season_forecast(fct_matches: DataFrame) -> DataFrame:
    """Every team's chance to finish an unfinished league season on most points.

    Open matches end as the played ones of the competition did, in all its seasons: with the same shares of
    home wins, draws and away wins, or a third each where none was played.  One task simulates one season; it
    holds the season's teams and open matches only.
    """
    league = _fixtures(fct_matches).filter((F.col("stage") == "REGULAR_SEASON") & F.col("competition_id").isNotNull() & F.col("season_year").isNotNull())
    league = league.withColumn("open", F.col("status").isin("SCHEDULED", "TIMED")).filter(F.col("open") | F.col("outcome").isNotNull())
    shares = league.groupBy("competition_id").agg(*[
        F.coalesce(F.try_divide(F.count_if(F.col("outcome") == o.upper()), F.count("outcome")), F.lit(1 / 3)).alias(f"{o}_share") for o in ("home", "away")])
    matches = league.filter("open").select(*SEASON, "match_id", "home_team_id", "away_team_id").join(shares, "competition_id")
    teams = (_sides(league, *SEASON, "open").groupBy(*SEASON, "team_id")
             .agg(F.coalesce(F.sum(F.when(~F.col("open"), F.col("points"))), F.lit(0)).alias("points"), F.count_if("open").alias("open_matches"))
             .join(league.filter("open").select(*SEASON).distinct(), SEASON, "left_semi"))
    # Both sides come from the same rows, so one needs keys of its own.
    matches = matches.withColumnsRenamed({c: f"open_{c}" for c in SEASON})
    return teams.groupBy(*SEASON).cogroup(matches.groupBy(*[f"open_{c}" for c in SEASON])).applyInPandas(
        _title_chances, "competition_id long, season_year long, team_id long, points long, open_matches long, title_chance double")
