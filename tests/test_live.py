"""Live match states on small invented responses: order, splits and repeats of the input change nothing."""

import os

import pytest

from pitchside import jobs
from pitchside.session import fresh_dir
from pitchside.sources.tables import Warehouse
from pitchside.streaming import live
from test_arrival import landed, match


def scored(i, home, **changes):
    return {**match(i), "score": {"winner": None, "fullTime": {"home": home, "away": 0}}, **changes}


DAY = [("matches", "PL", 2024, {"matches": [scored(1, 0), scored(2, 1)]}), ("matches", "PL", 2024, {"matches": [scored(1, 3), scored(None, 9)]}),
       ("matches", "PL", 2024, {"matches": [scored(2, 7), scored(3, 7, utcDate="soon")]}), ("matches", "PL", 2024, None),
       ("matches", "PL", 2024, {"matches": [scored(1, None, status=None), scored(1, 4)]}), ("persons", None, None, None)]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5], [4, 3, 2, 1, 0, 5, 4, 2]])
def test_any_order_ends_in_the_same_states(spark, order):
    folder, wh = fresh_dir(spark, "landing"), Warehouse(spark, fresh_dir(spark, "live"))
    all_rows = landed(spark, DAY).coalesce(1)
    for i in order:
        all_rows.filter(f"response_id = {i + 1}").coalesce(1).write.mode("append").parquet(folder)
        live.follow_matches(spark, [folder], wh, f"{wh.root}/_checkpoint", files_per_trigger=1)
        if i == 2:
            live.compact_states(wh)
    assert {r.match_id: (r.home_score_full, r.status) for r in live.live_results(wh).collect()} == {1: (4, "FINISHED"), 2: (1, "FINISHED")}
    assert sorted((r.response_id, r.reason) for r in wh.table("payload_rejects").collect()) == [(3, "unfit_value"), (4, "null_body")]


def test_a_replayed_batch_changes_nothing(spark):
    folder, wh = fresh_dir(spark, "landing"), Warehouse(spark, fresh_dir(spark, "live"))
    landed(spark, DAY).coalesce(1).write.parquet(folder)
    for attempt in range(2):
        # A new checkpoint makes the stream start again with the first batch.
        live.follow_matches(spark, [folder], wh, f"{wh.root}/_checkpoint-{attempt}")
        assert (wh.table("match_states").count(), wh.table("payload_rejects").count()) == (2, 2)


def test_states_equal_the_stored_records(spark, data_root):
    """The latest landed record of every match, chosen without a stream."""
    root = os.path.join(data_root, "sf0.01")
    wh = Warehouse(spark, root)
    expected = {}
    both = wh.table("api_responses").unionByName(wh.table("next_responses").select(*wh.table("api_responses").columns))
    from pitchside.sources.landing import payload_records
    records = payload_records(both, ["matches"], fitting=True).selectExpr(
        "try_variant_get(record, '$.id', 'bigint') id", "fetched_at", "response_id", "ordinal", "try_variant_get(record, '$.status', 'string') status")
    for r in records.filter("id is not null").collect():
        expected[r.id] = max(expected.get(r.id, ()), (r.fetched_at, r.response_id, r.ordinal, r.status or ""))
    got = {r.match_id: (r.fetched_at, r.status or "") for r in jobs.live_results(spark, root).collect()}
    assert got == {i: (e[0], e[3]) for i, e in expected.items()} and got
