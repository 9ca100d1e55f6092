"""Season reports on small invented matches, tables and scorer lists, worked out by hand."""

import datetime as dt
import json

from pitchside.plans import marts, staging, trends
from pitchside.plans.models import Models
from pitchside.schemas import RAW_MATCHES, RAW_PERSONS, RAW_STANDINGS, RAW_TOP_SCORERS

DAY = dt.datetime(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def match(i, home, away, result, matchday=None, status="FINISHED", stage="FINAL", duration="REGULAR", winner=None, played=0, **events):
    full = {"home": result[0], "away": result[1]} if result else {"home": None, "away": None}
    return {"id": i, "utc_date": day(played), "status": status, "matchday": matchday, "stage": stage, "_ingested_at": day(30),
            "area": "null", "competition": '{"id": 1, "code": "PL"}', "season": '{"startDate": "2023-08-01"}', "odds": "null",
            "home_team": json.dumps({"id": home}), "away_team": json.dumps({"id": away}), "penalties": "[]", "referees": "[]",
            "score": json.dumps({"winner": winner, "duration": duration, "fullTime": full}),
            **{k: json.dumps(events.get(k, [])) for k in ("goals", "bookings", "substitutions")}}


def table(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_tables_keep_resting_teams_and_share_positions(spark):
    raw = spark.createDataFrame([match(1, 10, 11, (2, 0), 1), match(2, 12, 13, (2, 0), 1), match(3, 10, 12, (1, 1), 3),
                                 match(4, 11, 13, None, 3), match(5, 11, 13, (9, 0), 3, status="POSTPONED")], RAW_MATCHES)
    out = trends.standings_by_matchday(marts.fct_matches(staging.stg_matches(raw)))
    assert table(out, "matchday", "team_id", "position", "points", "played_games", "goal_difference") == [
        (1, 10, 1, 3, 1, 2), (1, 11, 3, 0, 1, -2), (1, 12, 1, 3, 1, 2), (1, 13, 3, 0, 1, -2),
        (3, 10, 1, 4, 2, 2), (3, 11, 3, 0, 1, -2), (3, 12, 1, 4, 2, 2), (3, 13, 3, 0, 1, -2)]


def test_movement_compares_with_the_matchday_stored_before(spark):
    def snapshot(matchday, position, points, at):
        entry = [{"position": position, "team": {"id": 10}, "points": points}]
        return {"competition_id": 1, "season_year": 2023, "matchday": matchday, "type": "TOTAL", "table": json.dumps(entry), "_ingested_at": day(at)}
    raw = spark.createDataFrame([snapshot(2, 9, 1, 1), snapshot(2, 5, 3, 2), snapshot(2, 6, 3, 2), snapshot(7, 2, 12, 3),
                                 snapshot(9, None, 11, 4), snapshot(None, 1, 99, 5)], RAW_STANDINGS)
    assert table(trends.standings_movement(raw), "matchday", "previous_matchday", "position", "positions_gained", "points_gained") == [
        (7, 2, 2, 3, 9), (9, 7, None, None, -1)]


def test_progress_is_per_scorer(spark):
    def row(player, goals, at):
        return {"competition_id": 1, "season_year": 2023, "player_id": player, "goals": goals, "player": "{}", "team": "null", "_ingested_at": day(at)}
    raw = spark.createDataFrame([row(1, 4, 1), row(1, 5, 1), row(1, 7, 4), row(1, 6, 5), row(2, 1, 2), row(None, 1, 1), row(None, 2, 2),
                                 row(3, None, 1), row(3, 2, 2)], RAW_TOP_SCORERS)
    assert table(trends.scorer_progress(raw), "person_id", "goals", "goals_added") == [(1, 6, -1), (1, 7, 2), (3, 2, None)]


def test_ties_add_up_their_legs(spark):
    raw = spark.createDataFrame([
        match(1, 11, 10, (2, 1), played=1), match(2, 10, 11, (3, 2), played=8, duration="PENALTY_SHOOTOUT", winner="AWAY_TEAM"),
        match(3, 12, 13, (0, 0), played=2), match(4, 14, 14, (1, 0)), match(5, 10, 12, (1, 0), matchday=4),
        match(6, 15, 16, (0, 1), stage="SEMI_FINALS")], RAW_MATCHES)
    assert table(trends.match_results_by_round(raw), "stage", "team_a_id", "team_b_id", "legs", "team_a_goals", "team_b_goals", "ahead_team_id") == [
        ("FINAL", 11, 10, 2, 4, 4, 11), ("FINAL", 12, 13, 1, 0, 0, None), ("SEMI_FINALS", 15, 16, 1, 0, 1, 16)]


def test_players_are_counted_in_each_role(spark):
    goal = {"minute": 5, "team": {"id": 10}, "scorer": {"id": 1}, "assist": {"id": 2}}
    raw = spark.createDataFrame([match(1, 10, 11, (3, 1), 1, goals=[{**goal, "type": "REGULAR"}, {**goal, "type": "PENALTY", "assist": None}, goal, {**goal, "type": "OWN", "assist": None}],
                                       bookings=[{"minute": 9, "player": {"id": 2}, "card": "YELLOW"}, {"minute": 10, "player": {"id": 2}, "card": "YELLOW_RED"}],
                                       substitutions=[{"minute": 60, "playerIn": {"id": 3}, "playerOut": {"id": 1}}])], RAW_MATCHES)
    persons = spark.createDataFrame([{"id": 1, "name": "Ann", "current_team": "null", "_ingested_at": DAY}], RAW_PERSONS)
    m = Models({"raw_matches": raw, "raw_persons": persons})
    out = trends.player_season_statistics(m.current_matches, m.dim_persons)
    assert table(out.drop("competition_id", "season_year"), "*") == [
        (1, "Ann", 3, 1, 1, 0, 0, 0, 0, 1), (2, None, 0, 0, 0, 2, 1, 1, 0, 0), (3, None, 0, 0, 0, 0, 0, 0, 1, 0)]
