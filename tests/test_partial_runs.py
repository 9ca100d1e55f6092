"""Single resources, a following day and marts without broken rows, each through a warehouse of its own."""

import os

import pytest

from pitchside import jobs
from pitchside.plans import partial_runs, runs
from pitchside.plans.models import Models
from pitchside.session import fresh_dir
from pitchside.sources.tables import Warehouse


@pytest.fixture
def wh(spark, data_root):
    return Warehouse(spark, fresh_dir(spark, "partial"), seed=os.path.join(data_root, "sf0.01"))


def test_one_resource_leaves_the_others_alone(spark, wh):
    with pytest.raises(ValueError):
        partial_runs.ingest_resource(spark, wh.table("api_responses"), wh, "stadiums")
    expected = jobs.ingest_matches(spark, wh.seed).count()
    first = {r.table_name: r for r in partial_runs.ingest_resource(spark, wh.table("api_responses"), wh, "matches").collect()}
    assert first["raw_matches"].rows_appended == expected > 0
    assert sum(r.rows_appended for r in first.values()) == expected and len(first) == 7
    again = partial_runs.ingest_resource(spark, wh.table("api_responses"), wh, "matches").collect()
    assert sum(r.rows_appended for r in again) == 0


def test_published_marts_pass_every_check(spark, wh):
    counts = partial_runs.publish_valid_marts(Models(wh.table), wh, runs.version_of(0)).collect()
    assert all(r.built_rows == r.published_rows + r.quarantined_rows for r in counts) and len(counts) == 9
    assert sum(r.quarantined_rows for r in counts) > 0
    report = wh.table("quality_report")
    assert report.count() == 35 and report.filter("NOT passed").count() == 0
    for r in counts:
        assert wh.table(r.mart).count() == r.published_rows and wh.table(f"quarantine_{r.mart}").count() == r.quarantined_rows
