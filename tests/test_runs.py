"""Runs, streams and plans over the small table sets."""

import os

from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.operators.incremental import watermark_micros
from pitchside.plans import incremental, marts, staging
from pitchside.schemas import RAW_MATCHES
from pitchside.session import fresh_dir
from pitchside.sources.tables import Warehouse
from pitchside.streaming import ingest as stream


def folder(data_root, scale="sf0.01"):
    return os.path.join(data_root, scale)


def test_incremental_matches_equal_full_build_for_ordered_batches(spark, data_root):
    raw = Warehouse(spark, folder(data_root)).table("raw_matches")
    lo, hi = raw.agg(F.min(F.unix_micros("_ingested_at")), F.max(F.unix_micros("_ingested_at"))).first()
    cut = (lo + hi) // 2
    first = raw.filter(F.unix_micros("_ingested_at") <= cut)
    stored = marts.fct_matches(staging.stg_matches(first), keep_ingested_at=True)
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    updated = incremental.incremental_fct_matches(stored, staging.stg_matches(raw))
    # Matches whose every row is stamped after the cut are merged exactly as a full build has them.
    full = marts.fct_matches(staging.stg_matches(raw), keep_ingested_at=True)
    on_time = (raw.groupBy("id").agg(F.min(F.unix_micros("_ingested_at")).alias("first"))
               .filter(F.col("first") > cut).select("id"))
    u = {r.match_id: r for r in updated.join(on_time.withColumnRenamed("id", "match_id"), "match_id").collect()}
    f = {r.match_id: r for r in full.join(on_time.withColumnRenamed("id", "match_id"), "match_id").collect()}
    assert u == f
    assert watermark_micros(updated) >= watermark_micros(stored)


def test_stream_restart_and_replay_append_nothing_twice(spark, data_root):
    root = folder(data_root)
    wh = Warehouse(spark, fresh_dir(spark, "stream-test"), seed=root)
    ckpt = f"{wh.root}/_checkpoint"
    stream.stream_ingest_matches(spark, f"{root}/api_responses.parquet", wh, ckpt)
    first = stream.appended_rows(spark, wh, "raw_matches").count()
    stream.stream_ingest_matches(spark, f"{root}/api_responses.parquet", wh, ckpt)
    assert stream.appended_rows(spark, wh, "raw_matches").count() == first
    batch_ids = {r.id for r in jobs.ingest_matches(spark, root).collect()}
    streamed = stream.appended_rows(spark, wh, "raw_matches")
    assert {r.id for r in streamed.collect()} == batch_ids
    assert streamed.groupBy("id").count().filter("count > 1").count() == 0


def test_partitioned_write_round_trips(spark, data_root):
    root = folder(data_root)
    back = jobs.write_raw_partitioned(spark, root)
    src = Warehouse(spark, root).table("raw_matches")
    assert dict(back.dtypes)["id"] == "bigint" and dict(back.dtypes)["day"] == "date"
    assert sorted(map(tuple, back.drop("day").collect()), key=str) == sorted(map(tuple, src.collect()), key=str)


def test_ingest_run_twice_appends_nothing_the_second_time(spark, data_root):
    root = folder(data_root, "sf0.001")
    from pitchside.plans import runs
    wh = Warehouse(spark, fresh_dir(spark, "rerun"), seed=root)
    responses = wh.table("api_responses")
    t = runs.next_batch_micros(wh, responses)
    runs.ingest_run(spark, responses, wh, t, changed_snapshots=False)
    counts = {n: wh.table(n).count() for n in ("raw_matches", "raw_teams", "raw_persons", "raw_areas")}
    runs.ingest_run(spark, responses, wh, runs.next_batch_micros(wh, responses), changed_snapshots=False)
    assert {n: wh.table(n).count() for n in counts} == counts


def test_plans_stay_in_the_jvm_and_scan_matches_once(spark, data_root):
    root = folder(data_root, "sf0.001")
    for name in ("match_results", "fct_match_events", "team_statistics", "ingest_matches", "quality_report"):
        plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name
    events = jobs.int_match_events(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert events.count("Relation [") == 1


def test_raw_schema_is_declared(spark, data_root):
    df = Warehouse(spark, folder(data_root)).table("raw_matches")
    assert df.schema == RAW_MATCHES


def test_marts_follow_their_declared_columns_and_types(spark, data_root):
    from pitchside.plans.quality import contract_mismatches
    models = jobs.models(spark, folder(data_root, "sf0.001"))
    assert contract_mismatches(spark, models).isEmpty()
    models.dim_areas = models.dim_areas.withColumnRenamed("code", "short")
    assert {(r.column, r.found) for r in contract_mismatches(spark, models).collect()} == {("code", "missing"), ("short", "string")}
