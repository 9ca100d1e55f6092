"""Landing scan and ingest jobs on small made-up responses.

All bodies below are invented for the tests: they imitate API responses, including broken
ones (an HTML error page, truncated JSON, a rate-limit message).
"""

import datetime as dt

from pyspark.sql import functions as F

from pitchside.plans import ingest
from pitchside.plans.intermediate import int_match_events, int_match_events_ordinal
from pitchside.schemas import API_RESPONSES, RAW_MATCHES, RAW_STANDINGS
from pitchside.sources.landing import payload_records, payload_rejects, read_payloads

T = dt.datetime(2026, 1, 1)


def responses(spark, rows):
    full = [(i + 1, r, c, s, T + dt.timedelta(seconds=i), b) for i, (r, c, s, b) in enumerate(rows)]
    return spark.createDataFrame(full, API_RESPONSES)


def test_rejects_and_records(spark):
    df = responses(spark, [
        ("matches", "PL", 2024, None),
        ("matches", "PL", 2024, "<html><body>502 Bad Gateway</body></html>"),
        ("matches", "PL", 2024, '{"matches": [{"id": 1}'),
        ("matches", "PL", 2024, "[1, 2]"),
        ("persons", None, None, '{"message": "You reached your request limit.", "errorCode": 429}'),
        ("persons", None, None, '{"id": null, "name": "x"}'),
        ("competition", "PL", None, '{"id": 5, "seasons": null}'),
        ("matches", "PL", 2024, '{"matches": {"id": 1}}'),
        ("matches", "PL", 2024, '{"matches": []}'),
        ("matches", "PL", 2024, '{"matches": [{"id": 7}, {"id": 8, "x": [1]}]}'),
        ("persons", None, None, '{"id": 9, "name": "Ana"}'),
    ])
    reasons = {r.response_id: r.reason for r in payload_rejects(df).collect()}
    assert reasons == {1: "null_body", 2: "malformed", 3: "malformed", 4: "malformed", 5: "missing_key",
                       6: "missing_key", 7: "missing_key", 8: "missing_key"}
    recs = sorted((r.response_id, r.ordinal) for r in read_payloads(df).collect())
    assert recs == [(10, 0), (10, 1), (11, 0)]


MATCH = ('{"id": %d, "utcDate": "2025-03-01T15:00:00Z", "status": "%s", "matchday": 3, "stage": "REGULAR_SEASON",'
         ' "competition": {"id": 5, "code": "PL"}, "season": {"startDate": "2024-08-10"},'
         ' "homeTeam": {"id": 61, "name": "A"}, "awayTeam": {"id": 62, "name": "B"},'
         ' "score": {"winner": null, "fullTime": {"home": %s, "away": %s}}, "goals": %s}')


def test_ingest_matches_first_write_wins_and_rerun_adds_nothing(spark):
    body = '{"matches": [%s, %s]}' % (MATCH % (1, "TIMED", "null", "null", "[]"),
                                       MATCH % (2, "TIMED", "null", "null", "null"))
    later = '{"matches": [%s]}' % (MATCH % (1, "FINISHED", 2, 1, '[{"minute": 5, "scorer": {"id": 9}}]'))
    df = responses(spark, [("matches", "PL", 2024, body), ("matches", "PL", 2024, later)])
    records = payload_records(df)
    stored = spark.createDataFrame([], RAW_MATCHES)
    new = ingest.raw_columns(ingest.ingest_matches(records, stored, 1_000_000), RAW_MATCHES)
    rows = {r.id: r for r in new.collect()}
    assert set(rows) == {1, 2} and rows[1].status == "TIMED"
    assert rows[1].goals == "[]" and rows[2].goals == "null" and rows[1].odds == "null"
    assert rows[1]._ingested_at == dt.datetime(1970, 1, 1, 0, 0, 1)
    stored = spark.createDataFrame(new.collect(), RAW_MATCHES)
    assert ingest.ingest_matches(records, stored, 2_000_000).count() == 0
    assert ingest.append_changed_matches(records, stored, 2_000_000).count() == 0


def test_changed_mode_appends_a_played_result(spark):
    timed = '{"matches": [%s]}' % (MATCH % (1, "TIMED", "null", "null", "[]"))
    played = '{"matches": [%s]}' % (MATCH % (1, "FINISHED", 2, 1, "[]"))
    first = payload_records(responses(spark, [("matches", "PL", 2024, timed)]))
    stored = spark.createDataFrame(
        ingest.raw_columns(ingest.ingest_matches(first, spark.createDataFrame([], RAW_MATCHES), 1), RAW_MATCHES)
        .collect(), RAW_MATCHES)
    second = payload_records(responses(spark, [("matches", "PL", 2024, played)]))
    out = ingest.raw_columns(ingest.append_changed_matches(second, stored, 5), RAW_MATCHES).collect()
    assert [(r.id, r.status) for r in out] == [(1, "FINISHED")]
    stored2 = spark.createDataFrame(stored.collect() + out, RAW_MATCHES)
    assert ingest.append_changed_matches(second, stored2, 9).count() == 0


def test_standings_keep_every_group_of_the_first_response_and_null_matchday_matches(spark):
    body = ('{"season": {"currentMatchday": null}, "standings": ['
            '{"stage": "GROUP_STAGE", "type": "TOTAL", "group": "A", "table": []},'
            '{"stage": "GROUP_STAGE", "type": "TOTAL", "group": "B", "table": [{"position": 1}]}]}')
    df = responses(spark, [("standings", "CL", 2024, body), ("standings", "CL", 2024, body),
                           ("competitions", None, None, '{"competitions": [{"id": 7, "code": "CL"}]}')])
    records = payload_records(df, envelope={"matchday": ("$.season.currentMatchday", "bigint")})
    scope = ingest.ingest_scope(spark, records, ["CL"], season=2024)
    empty = spark.createDataFrame([], RAW_STANDINGS)
    new = ingest.raw_columns(ingest.ingest_standings(records, empty, scope, 1), RAW_STANDINGS).collect()
    assert sorted(r.group for r in new) == ["A", "B"] and {r.competition_id for r in new} == {7}
    stored = spark.createDataFrame(new, RAW_STANDINGS)
    assert ingest.ingest_standings(records, stored, scope, 2).count() == 0
    assert ingest.append_changed_standings(records, stored, scope, 2).count() == 0


def test_unknown_code_is_a_skipped_scope(spark):
    df = responses(spark, [("competitions", None, None, '{"competitions": [{"id": 7, "code": "CL"}, '
                                                        '{"id": 8, "code": "CL"}]}'),
                           ("competition", "CL", None, '{"seasons": [{"startDate": "2021-08-01"}, '
                                                       '{"startDate": "2023-08-01"}, {"startDate": ""}]}')])
    rows = ingest.ingest_scope(spark, payload_records(df), ["CL", "XX"]).collect()
    assert sorted(rows, key=str) == sorted([("CL", 8, 2023, False), ("XX", None, None, True)], key=str)


def test_event_ordinals_make_ids_unique_within_a_row(spark):
    goals = '[{"minute": 5, "scorer": {"id": 9}}, {"minute": 5, "scorer": {"id": 9}}, {"minute": 7}]'
    m = spark.createDataFrame([(1, goals, "null", None)], "match_id long, goals string, bookings string, "
                                                           "substitutions string")
    plain = [r.event_id for r in int_match_events(m).collect()]
    assert len(plain) == 3 and plain[0] == plain[1]
    ids = [r.event_id for r in int_match_events_ordinal(m).collect()]
    assert ids[1] == ids[0] + "-2" and len(set(ids)) == 3


def test_squad_members_and_missing_persons(spark):
    body = ('{"teams": [{"id": 61, "squad": [{"id": 1, "name": "A"}, {"id": 0}, {"name": "no id"}, {"id": 1}]},'
            ' {"id": 62, "squad": null}]}')
    records = payload_records(responses(spark, [("teams", "PL", 2024, body)]))
    squad = ingest.squad_members(records)
    assert squad.count() == 4
    persons = spark.createDataFrame([(1,)], "id long")
    assert ingest.missing_persons(squad, persons.select(F.col("id"))).count() == 0
    assert ingest.missing_persons(squad, persons.filter("id = 2")).collect() == [(1,)]
