"""Season coverage and the refetch plan on small invented seasons and responses."""

import datetime as dt

from pitchside.plans import coverage
from pitchside.schemas import API_RESPONSES, RAW_PERSONS, RAW_STANDINGS, RAW_TEAMS, RAW_TOP_SCORERS
from pitchside.sources import landing

DAY = dt.datetime(2024, 1, 1)


def test_coverage_names_what_is_missing(spark):
    scope = spark.createDataFrame([("PL", 1, 2023), ("PL", 1, 2024), ("XX", None, None)], "competition_code string, competition_id long, season_year long")
    matches = spark.createDataFrame([(1, 2023, "FINISHED", 10, 11), (1, 2023, "TIMED", 11, None), (1, 2022, "FINISHED", 10, 11)],
                                    "competition_id long, season_year long, status string, home_team_id long, away_team_id long")
    teams = spark.createDataFrame([{"id": 10, "_ingested_at": DAY}, {"id": 10, "_ingested_at": DAY}], RAW_TEAMS)
    key = {"competition_id": 1, "season_year": 2023, "_ingested_at": DAY}
    standings = spark.createDataFrame([{**key, "matchday": m, "table": "[]"} for m in (3, 3, None)], RAW_STANDINGS)
    scorers = spark.createDataFrame([{**key, "player_id": 7, "player": "{}", "team": "null"}], RAW_TOP_SCORERS)
    rows = coverage.backfill_coverage(scope, matches, teams, standings, scorers).collect()
    empty = (0, 0, 0, 0, 0, 0, "matches,standings,top_scorers")
    assert {tuple(r) for r in rows} == {("PL", 1, 2023, 2, 1, 2, 1, 1, 1, "teams"), ("PL", 1, 2024, *empty), ("XX", None, None, *empty)}


def test_plan_lists_each_reason(spark):
    def response(i, resource, season, at, body):
        return {"response_id": i, "resource": resource, "competition_code": "PL" if season else None, "season_year": season,
                "fetched_at": DAY + dt.timedelta(days=at), "body": body}
    squad = '{"teams": [{"id": 10, "squad": [{"id": 1}, {"id": 2}, {"id": 3}, {"id": 0}]}]}'
    landed = spark.createDataFrame([
        response(1, "matches", 2023, 1, None), response(2, "matches", 2023, 2, '{"matches": []}'),
        response(3, "matches", 2024, 1, '{"matches": []}'), response(4, "matches", 2024, 2, "<html>"), response(5, "matches", 2024, 3, None),
        response(6, "teams", 2023, 1, squad), response(7, "persons", None, 9, '{"id": 2}'), response(8, "persons", None, 1, None)], API_RESPONSES)
    persons = spark.createDataFrame([{"id": 1, "current_team": "null", "_ingested_at": DAY}], RAW_PERSONS)
    matches = spark.createDataFrame([("PL", 2023, "TIMED", DAY), ("PL", 2023, "SCHEDULED", DAY + dt.timedelta(days=9)), ("PL", 2023, "FINISHED", DAY)],
                                    "competition_code string, season_year long, status string, utc_date timestamp")
    rows = coverage.refetch_plan(landed, landing.payload_records(landed, ["teams", "persons"]), persons, matches).collect()
    assert {tuple(r) for r in rows} == {("rejected", "matches", "PL", 2024, None, 2), ("missing_person", "persons", None, None, 3, 1),
                                        ("overdue", "matches", "PL", 2023, None, 1)}
