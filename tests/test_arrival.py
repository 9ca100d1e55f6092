"""Ingest runs whose responses arrive in parts, in any order, or more than once.

All bodies are invented for the tests.
"""

import datetime as dt
import json

from pitchside.plans import ingest, runs
from pitchside.schemas import API_RESPONSES
from pitchside.session import fresh_dir
from pitchside.sources.landing import payload_records, payload_rejects, read_payloads
from pitchside.sources.tables import Warehouse

T = dt.datetime(2026, 1, 1)


def match(i, season=2024):
    return {"id": i, "utcDate": "2024-09-01T15:00:00Z", "status": "FINISHED", "competition": {"id": 5, "code": "PL"},
            "season": {"id": 1, "startDate": f"{season}-08-01"}, "homeTeam": {"id": 61}, "awayTeam": {"id": 62},
            "score": {"winner": "HOME_TEAM", "fullTime": {"home": 1, "away": 0}}, "goals": [{"minute": 5, "type": "REGULAR", "team": {"id": 61}, "scorer": {"id": 9}}]}


PARTS = [
    ("competitions", None, None, {"competitions": [{"id": 5, "code": "PL", "name": "League"}]}),
    ("competition", "PL", None, {"id": 5, "seasons": [{"id": 1, "startDate": "2024-08-01"}]}),
    ("teams", "PL", 2024, {"teams": [{"id": 61, "name": "A", "squad": [{"id": 9, "name": "Ana"}]}]}),
    ("persons", None, None, {"id": 9, "name": "Ana"}),
    ("matches", "PL", 2024, {"matches": [match(1), match(2)]}),
]


def landed(spark, parts, first=0):
    rows = [(first + i + 1, r, c, s, T + dt.timedelta(seconds=first + i), b if b is None or isinstance(b, str) else json.dumps(b))
            for i, (r, c, s, b) in enumerate(parts)]
    return spark.createDataFrame(rows, API_RESPONSES)


def stored_ids(wh):
    return {t: sorted(r.id for r in wh.table(t).collect()) for t in ("raw_competitions", "raw_teams", "raw_persons", "raw_matches")}


def run(spark, wh, responses):
    return runs.ingest_run(spark, responses, wh, runs.next_batch_micros(wh, responses))


def test_order_of_arrival_and_repeats_change_nothing(spark):
    wh = Warehouse(spark, fresh_dir(spark, "arrival"))
    run(spark, wh, landed(spark, [PARTS[4], PARTS[3], ("matches", "PL", 2024, None)], first=3))
    assert stored_ids(wh)["raw_matches"] == []
    run(spark, wh, landed(spark, PARTS[:3]))
    want = {"raw_competitions": [5], "raw_teams": [61], "raw_persons": [9], "raw_matches": [1, 2]}
    assert stored_ids(wh) == want
    run(spark, wh, landed(spark, [PARTS[4], PARTS[3], ("matches", "PL", 2024, None)], first=3))
    assert stored_ids(wh) == want and wh.table("payload_rejects").count() == 1

    # A full refresh with one match gone leaves none of its events.
    runs.build_star_schema(spark, wh, runs.version_of(1), block_on_failure=False)
    assert {r.match_id for r in wh.table("fct_match_events").collect()} == {1, 2}
    # The competition's id comes from what is stored.
    runs.refresh_scope(spark, landed(spark, [("matches", "PL", 2024, {"matches": [match(2)]})]), wh, "PL")
    assert {r.match_id for r in wh.table("fct_matches").collect()} == {2}
    assert {r.match_id for r in wh.table("fct_match_events").collect()} == {2}


def test_text_after_the_object_is_malformed(spark):
    bodies = ['{"matches": [{"id": 1}]} <html>', '{"matches": [{"id": 1}]} {"matches": []}', '{"matches": [{"id": 1}]}, {"matches": []}', '{"matches": [{"id": 1}]}\n']
    df = landed(spark, [("matches", "PL", 2024, b) for b in bodies])
    assert {r.response_id: r.reason for r in payload_rejects(df).collect()} == dict.fromkeys([1, 2, 3], "malformed")
    assert [r.response_id for r in read_payloads(df).collect()] == [4]


def test_an_empty_latest_competition_list_counts(spark):
    df = landed(spark, [PARTS[0], PARTS[1], ("competitions", None, None, {"competitions": []})])
    scope = ingest.ingest_scope(spark, payload_records(df, keep_empty=["competitions"]), ["PL"]).collect()
    assert [(r.competition_code, r.competition_id, r.skipped) for r in scope] == [("PL", None, True)]


def test_bodies_are_parsed_once(spark):
    plan = payload_records(landed(spark, PARTS))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("parse" in line.lower() for line in filters)
