"""Jobs that store their result leave a table that holds what they return."""

import os

import pytest

import oracle
from pitchside import jobs, stored_jobs
from pitchside.session import fresh_dir
from pitchside.sources.tables import Warehouse


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", ["areas", "competitions", "matches", "teams", "persons"])
def test_ingest_appends_to_the_raw_table(spark, data_root, name):
    root, into = os.path.join(data_root, "sf0.001"), fresh_dir(spark, "test")
    before, expected = Warehouse(spark, root).table(f"raw_{name}"), getattr(jobs, f"ingest_{name}")(spark, root)
    returned = getattr(stored_jobs, f"ingest_{name}")(spark, root, into)
    assert rows(returned) == rows(expected)
    assert rows(Warehouse(spark, into).table(f"raw_{name}")) == rows(before.unionByName(expected))


def test_quarantine_holds_each_response_once(spark, data_root):
    root, into = os.path.join(data_root, "sf0.01"), fresh_dir(spark, "test")
    expected = rows(jobs.payload_rejects(spark, root))
    assert expected
    for _ in range(2):
        assert rows(stored_jobs.payload_rejects(spark, root, into)) == expected


def test_a_rerun_adds_no_raw_rows(spark, data_root):
    root, into = os.path.join(data_root, "sf0.001"), fresh_dir(spark, "test")
    assert oracle.diff(stored_jobs.reconcile_counts(spark, root, into), root, "reconcile_counts") is None
    counts = Warehouse(spark, into).table("rerun_counts").collect()
    assert len(counts) == 7 and all(r.equal for r in counts)
    # The first of the two runs did add rows.
    assert any(r.rows_before > Warehouse(spark, root).table(r.table_name).count() for r in counts)


def test_squad_members_without_details_are_kept(spark, data_root):
    root, into = os.path.join(data_root, "sf0.01"), fresh_dir(spark, "test")
    new = {r.id for r in stored_jobs.ingest_persons(spark, root, into).collect()}
    skipped = {r.person_id for r in Warehouse(spark, into).table("persons_without_details").collect()}
    assert new | skipped == {r.person_id for r in jobs.missing_persons(spark, root).collect()} and not new & skipped
