"""Generic operators on small hand-built tables, including NULLs, ties and repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.functions.keys import season_key, surrogate_key
from pitchside.operators.checks import (check_accepted_values, check_not_null, check_unique,
                                        check_unique_combination)
from pitchside.operators.dedup import earliest_by_key, latest_by_key
from pitchside.operators.incremental import (DuplicateKeyError, high_water_mark, merge_upsert, since_watermark,
                                             watermark_micros)
from pitchside.operators.joins import anti_join_keys
from pitchside.operators.ranking import competition_rank, top_k_per_group
from pitchside.operators.scope import delete_scope
from pitchside.plans.marts import FCT_MATCHES_COLUMNS, current_matches, fct_matches

T0 = dt.datetime(2025, 1, 1)


def ts(h):
    return T0 + dt.timedelta(hours=h)


def test_surrogate_keys_match_published_examples(spark):
    df = spark.createDataFrame([(2021, 2023, 2, "TOTAL", 57, 10, 1, "GOAL", 23)],
                               "c long, s long, m long, t string, team long, p long, mid long, e string, mi long")
    r = df.select(surrogate_key("c", "s", "m", "t", "team").alias("a"), surrogate_key("c", "s", "p").alias("b"),
                  surrogate_key("mid", "e", "mi", "p").alias("c")).first()
    assert r.a == "3e605978ef65dd1a87c79d6f83252908"
    assert r.b == "8a6db4d362d8b6b7e9094c07b13b38b3"
    assert r.c == "dfc9c5948aacdc566f59343c9d139db9"


def test_surrogate_key_null_differs_from_empty(spark):
    df = spark.createDataFrame([(None,), ("",)], "x string")
    assert df.select(surrogate_key("x")).distinct().count() == 2


def test_season_key_null_propagates(spark):
    df = spark.createDataFrame([("PL", 2023), (None, 2023), ("PL", None)], "c string, y long")
    assert [r[0] for r in df.select(season_key("c", "y")).collect()] == ["PL-2023", None, None]


def test_latest_by_key_groups_nulls_and_breaks_ties_deterministically(spark):
    rows = [(1, "a", ts(1)), (1, "b", ts(2)), (None, "x", ts(1)), (None, "y", ts(3)),
            (2, "p", ts(5)), (2, "q", ts(5))]
    df = spark.createDataFrame(rows, "k long, v string, _ingested_at timestamp")
    out = {r.k: r.v for r in latest_by_key(df, ["k"]).collect()}
    assert out == {1: "b", None: "y", 2: "q"}
    again = {r.k: r.v for r in latest_by_key(df.repartition(3), ["k"]).collect()}
    assert again == out


def test_match_fact_and_events_take_the_same_row_of_a_tie(spark):
    names = ["match_id", *[c for c in FCT_MATCHES_COLUMNS if c not in ("match_id", "winner")], "winner", "goals", "_ingested_at"]
    rows = [(1, *["s"] * 12, winner, goals, ts(1)) for winner, goals in (("AWAY_TEAM", "[9]"), ("HOME_TEAM", "[1]"), (None, "[5]"))]
    df = spark.createDataFrame(rows, ", ".join(f"{n} {'timestamp' if n == '_ingested_at' else 'string'}" for n in names))
    assert fct_matches(df).first().winner == "HOME_TEAM"
    assert current_matches(df).first().goals == "[1]"


@pytest.mark.parametrize("report", [jobs.match_results, jobs.team_statistics])
def test_match_reports_do_not_read_event_texts(spark, data_root, report):
    plan = report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "home_team" in plan
    assert not any(f"{c}#" in plan for c in ("goals", "bookings", "substitutions", "referees"))


def test_earliest_by_key_uses_the_whole_order(spark):
    rows = [(1, ts(1), 9, 0, "late id"), (1, ts(1), 3, 1, "first"), (1, ts(0), 5, 0, "earliest")]
    df = spark.createDataFrame(rows, "id long, fetched_at timestamp, response_id long, ordinal int, v string")
    assert earliest_by_key(df, ["id"], ["fetched_at", "response_id", "ordinal"]).first().v == "earliest"


def test_anti_join_null_safe_matches_null_key_parts(spark):
    batch = spark.createDataFrame([(1, None, "TOTAL"), (1, 2, "TOTAL")], "c long, m long, t string")
    stored = spark.createDataFrame([(1, None, "TOTAL")], "c long, m long, t string")
    assert anti_join_keys(batch, stored, ["c", "m", "t"], null_safe=True).collect() == [(1, 2, "TOTAL")]
    assert anti_join_keys(batch, stored, ["c", "m", "t"]).count() == 2


def test_high_water_mark_and_strict_watermark(spark):
    df = spark.createDataFrame([(1, ts(1)), (2, ts(2)), (3, ts(2)), (4, None)], "id long, _ingested_at timestamp")
    assert high_water_mark(df).first()[0] == ts(2)
    assert high_water_mark(df.limit(0)).first()[0] is None
    wm = watermark_micros(df.filter("id = 1"))
    assert sorted(r.id for r in since_watermark(df, wm).collect()) == [2, 3]
    assert since_watermark(df, None).count() == 4


def test_merge_upsert_replaces_inserts_keeps_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k long, v string")
    batch = spark.createDataFrame([(1, "new"), (3, "ins")], "k long, v string")
    once = merge_upsert(target, batch, ["k"])
    assert sorted(once.collect()) == [(1, "new"), (2, "keep"), (3, "ins")]
    assert sorted(merge_upsert(once, batch, ["k"]).collect()) == sorted(once.collect())
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, batch.unionByName(batch), ["k"])


def test_delete_scope_keeps_unknown_scope_and_repeats(spark):
    df = spark.createDataFrame([(1, 2023), (1, 2024), (1, None), (None, 2023), (2, 2023), (2, 2023)],
                               "competition_id long, season_year long")
    once = delete_scope(df, 1, 2023)
    assert sorted(once.collect(), key=str) == sorted([(1, 2024), (1, None), (None, 2023), (2, 2023), (2, 2023)],
                                                     key=str)
    assert sorted(delete_scope(once, 1, 2023).collect(), key=str) == sorted(once.collect(), key=str)
    assert sorted(delete_scope(df, 1).collect(), key=str) == sorted([(None, 2023), (2, 2023), (2, 2023)], key=str)


def test_checks_find_injected_faults(spark):
    df = spark.createDataFrame([(1, "FINISHED"), (1, "finished"), (None, "FINISHED "), (None, None)],
                               "id long, status string")
    assert check_unique(df, "id").collect() == [(1, 2)]
    assert check_not_null(df, "id").count() == 2
    bad = {r.value: r.n_rows for r in check_accepted_values(df, "status", ["FINISHED"]).collect()}
    assert bad == {"finished": 1, "FINISHED ": 1}
    assert sorted(check_unique_combination(df.select("id"), ["id"]).collect(), key=str) == sorted(
        [(1, 2), (None, 2)], key=str)
    clean = spark.createDataFrame([(1, "FINISHED"), (2, None)], "id long, status string")
    assert check_unique(clean, "id").count() == 0
    assert check_accepted_values(clean, "status", ["FINISHED"]).count() == 0


def test_competition_rank_shares_ties_and_puts_null_last(spark):
    df = spark.createDataFrame([(1, "a", 10), (1, "b", 10), (1, "c", 7), (1, "d", None), (2, "e", None)],
                               "g long, p string, goals long")
    out = {r.p: r["rank"] for r in competition_rank(df, ["g"], "goals").collect()}
    assert out == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 1}


def test_top_k_breaks_ties_at_the_cut(spark):
    df = spark.createDataFrame([(1, 5, 10), (1, 3, 10), (1, 4, 9), (1, None, 10)], "g long, p long, goals long")
    top = top_k_per_group(df, ["g"], [F.col("goals").desc_nulls_last(), F.col("p").asc_nulls_last()], 2)
    assert [(r.p, r.rn) for r in top.orderBy("rn").collect()] == [(3, 1), (5, 2)]
