"""Ordered runs: the ingest of every resource, the star-schema build, the daily increment,
the initial backfill and the scoped full refresh.

Each run writes below one warehouse folder (``sources.tables.Warehouse``) and is safe to
rerun: raw appends are idempotent by key, dimensions are replaced, facts merge from their
own high-water marks, and every replaced table is written to a new version.
"""

from __future__ import annotations

from collections.abc import Sequence
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans import incremental, ingest
from pitchside.plans.models import DIMENSIONS, FACTS, INTERMEDIATE, RAW_TABLES, STAGING, Models
from pitchside.plans.quality import quality_report
from pitchside.schemas import API_RESPONSES, FREE_PLAN_CODES, MART_CONTRACTS, MIN_SEASON_YEAR, RAW_SCHEMAS
from pitchside.sources import landing
from pitchside.sources.tables import Warehouse


class QualityGateError(RuntimeError):
    """A declared check failed, so the marts of this run were not published."""


def version_of(batch_micros: int) -> str:
    """Version name of one attempt at a run, sortable by when it began, with its batch time.

    A run that appends nothing leaves its batch time to the next one, a stopped run is tried again, and
    late responses can carry earlier times, so the batch time alone neither names nor orders the writes.
    """
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}-{time.monotonic_ns() % 1000:03d}-{batch_micros}"


def stored_scope(raw_competitions: DataFrame) -> DataFrame:
    """The id of every stored competition code: that of its last ingested row."""
    ids = (raw_competitions.filter(F.col("code").isNotNull()).groupBy(F.col("code").alias("competition_code"))
           .agg(F.max(F.struct("_ingested_at", "id")).alias("last")))
    return ids.select("competition_code", F.col("last.id").alias("competition_id"), F.lit(False).alias("skipped"))


def _with_open_responses(responses: DataFrame, wh: Warehouse) -> DataFrame:
    """The landed responses plus those that earlier runs could not place yet."""
    stored = wh.table("open_responses", API_RESPONSES)
    columns = API_RESPONSES.names
    return responses.select(*columns).unionByName(stored.select(*columns).join(responses.select("response_id"), "response_id", "left_anti"))


def _open_responses(responses: DataFrame, records: DataFrame, resolved: DataFrame, codes: Sequence[str], persons: DataFrame) -> DataFrame:
    """Responses that a later run needs again, so that nothing depends on the order of arrival.

    These are the competition lists and details, responses of wanted competitions whose id or season is
    not known yet, and person details whose team has not landed.
    """
    scope = F.col("resource").isin("competitions", "competition")
    waiting = responses.filter(F.col("resource").isin("matches", "teams", "standings", "top_scorers") & F.col("competition_code").isin(*codes)
                               & (F.col("season_year") >= MIN_SEASON_YEAR)).join(resolved, ["competition_code", "season_year"], "left_anti")
    details = ingest.person_rows(records).join(persons.select("id"), "id", "left_anti").select("response_id")
    columns = API_RESPONSES.names
    return (responses.filter(scope).select(*columns).unionByName(waiting.select(*columns))
            .unionByName(responses.join(details, "response_id", "left_semi").select(*columns)))


def next_batch_micros(wh: Warehouse, responses: DataFrame) -> int:
    """One microsecond after the newest landing fetch or stored ingest stamp."""
    parts = [responses.select(F.unix_micros("fetched_at").alias("t"))]
    parts += [wh.table(t).select(F.unix_micros("_ingested_at").alias("t")) for t in RAW_TABLES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (union.agg(F.max("t")).first()[0] or 0) + 1


def ingest_run(spark: SparkSession, responses: DataFrame, wh: Warehouse, batch_micros: int,
               codes: Sequence[str] = FREE_PLAN_CODES, competition: str | None = None,
               season: int | None = None, changed_snapshots: bool = True,
               changed_matches: bool = False) -> DataFrame:
    """Ingest areas, competitions and, per resolved competition season, matches, teams,
    persons, standings and scorers into the warehouse's raw tables.

    Landed bodies are parsed once and the records written to a staging table that every
    job reads.  Unknown codes are reported as skipped scopes and the run goes on.  With
    ``changed_snapshots`` standings and scorers use the changed mode, so updated goal
    totals and tables are appended; ``changed_matches`` does the same for played results.
    Responses that arrive before what they depend on are kept and taken up by a later run.
    Returns the run summary, which is also written as the ``ingest_summary`` table.
    """
    version = version_of(batch_micros)
    rejects = landing.payload_rejects(responses)
    if (quarantined := wh.table("payload_rejects")) is not None:
        rejects = rejects.join(quarantined.select("response_id"), "response_id", "left_anti").select(*quarantined.columns)
    wh.append(rejects, "payload_rejects", version)
    responses = _with_open_responses(responses, wh)
    records = landing.payload_records(
        responses, envelope={"matchday": ("$.season.currentMatchday", "bigint")}, keep_empty=["competitions"], fitting=True)
    records = wh.write_version(records, "_records", version, publish=False)
    scope = wh.write_version(ingest.ingest_scope(spark, records, codes, competition, season), "ingest_scope",
                             version)
    resolved = scope.filter(~F.col("skipped")).select("competition_code", "season_year")
    scoped = records.join(resolved, ["competition_code", "season_year"], "left_semi")
    global_records = records.filter(F.col("resource").isin("areas", "competitions", "persons"))

    appended = {}
    appended["raw_areas"] = wh.append(ingest.ingest_areas(global_records, wh.table("raw_areas"), batch_micros),
                                      "raw_areas", version)
    appended["raw_competitions"] = wh.append(
        ingest.ingest_competitions(global_records, wh.table("raw_competitions"), batch_micros, codes),
        "raw_competitions", version)
    match_job = ingest.append_changed_matches if changed_matches else ingest.ingest_matches
    appended["raw_matches"] = wh.append(match_job(scoped, wh.table("raw_matches"), batch_micros),
                                        "raw_matches", version)
    appended["raw_teams"] = wh.append(ingest.ingest_teams(scoped, wh.table("raw_teams"), batch_micros),
                                      "raw_teams", version)
    missing = ingest.missing_persons(ingest.squad_members(scoped), wh.table("raw_persons"))
    appended["raw_persons"] = wh.append(ingest.ingest_persons(global_records, missing, batch_micros),
                                        "raw_persons", version)
    standings_job = ingest.append_changed_standings if changed_snapshots else ingest.ingest_standings
    appended["raw_standings"] = wh.append(standings_job(scoped, wh.table("raw_standings"), scope, batch_micros),
                                          "raw_standings", version)
    scorers_job = ingest.append_changed_top_scorers if changed_snapshots else ingest.ingest_top_scorers
    appended["raw_top_scorers"] = wh.append(
        scorers_job(scoped, wh.table("raw_top_scorers"), scope, batch_micros),
        "raw_top_scorers", version)

    if competition is None and season is None:
        still_open = _open_responses(responses, records, resolved, codes, wh.table("raw_persons"))
        wh.write_version(still_open, "open_responses", version)
    # All rejects of the run count, also those that are in quarantine already.
    summary = ingest.ingest_summary(responses, landing.payload_rejects(responses), records.filter(F.col("record").isNotNull()), list(appended.values()))
    return wh.write_version(summary, "ingest_summary", version)


def fact_update(name: str, stored: DataFrame | None, models: Models) -> DataFrame:
    from pitchside.plans import marts
    if name == "fct_matches":
        return (incremental.incremental_fct_matches(stored, models.stg_matches) if stored is not None
                else marts.fct_matches(models.stg_matches, keep_ingested_at=True))
    if name == "fct_match_events":
        return (incremental.incremental_fct_match_events(stored, models.stg_matches) if stored is not None
                else marts.fct_match_events(models.stg_matches, keep_ingested_at=True))
    if name == "fct_standings":
        return (incremental.incremental_fct_standings(stored, models.raw("raw_standings")) if stored is not None
                else marts.fct_standings(models.stg_standings, keep_ingested_at=True))
    return (incremental.incremental_fct_top_scorers(stored, models.raw("raw_top_scorers")) if stored is not None
            else marts.fct_top_scorers(models.stg_top_scorers, keep_ingested_at=True))


def published_view(wh: Warehouse, name: str) -> DataFrame | None:
    """A mart as its contract publishes it: the stored ``_ingested_at`` is hidden."""
    df = wh.table(name)
    return None if df is None else df.select(*[c for c, _, _ in MART_CONTRACTS[name]])


def build_star_schema(spark: SparkSession, wh: Warehouse, version: str, block_on_failure: bool = True) -> DataFrame:
    """Staging and intermediate views, dimensions replaced, facts merged, then every declared
    check on the new models; the new marts are published only when every check passes.

    The marts of the run are written unpublished first and checked from those files, so the
    checks do not recompute them; publishing is a marker per table.
    """
    models = Models(wh.table)
    for name in (*STAGING, *INTERMEDIATE):
        models.model(name).createOrReplaceTempView(name)
    written = {}
    for name in DIMENSIONS:
        written[name] = wh.write_version(models.model(name), name, version, publish=False)
    for name in FACTS:
        stored = wh.table(name)
        written[name] = wh.write_version(fact_update(name, stored, models), name, version, publish=False)

    class Built(Models):
        def model(self, name: str) -> DataFrame:
            if name in written:
                df = written[name]
                return df.select(*[c for c, _, _ in MART_CONTRACTS[name]])
            return super().model(name)

    report = wh.write_version(quality_report(Built(wh.table)), "quality_report", version)
    failed = report.filter(~F.col("passed")).count()
    if failed and block_on_failure:
        raise QualityGateError(f"{failed} checks failed; marts of run {version} not published")
    for name in written:
        wh.publish(name, version)
    return report


def run_backfill(spark: SparkSession, responses: DataFrame, wh: Warehouse,
                 batch_micros: int | None = None) -> DataFrame:
    """Initial load of all free-plan competitions and seasons into empty raw tables, then full
    builds of every mart.  Stopped and rerun, the ingest appends nothing twice and the build
    starts from whatever versions were published.  Returns the row count of each table."""
    t = batch_micros or next_batch_micros(wh, responses)
    ingest_run(spark, responses, wh, t)
    build_star_schema(spark, wh, version_of(t), block_on_failure=False)
    counts = [wh.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table"), "n_rows")
              for n in (*RAW_TABLES, *DIMENSIONS, *FACTS)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_scope(spark: SparkSession, responses: DataFrame, wh: Warehouse, code: str,
                  season: int | None = None, batch_micros: int | None = None) -> DataFrame:
    """Full refresh of one competition (and season): its stored matches, standings and scorers
    are removed and its landed records ingested again; teams and persons stay; the scope is
    replaced in the facts.  Every changed table gets a new version.  The competition's id comes from the
    stored competitions, or from the responses if it is not stored.  Returns raw matches."""
    t = batch_micros or next_batch_micros(wh, responses)
    version = version_of(t)
    records = landing.payload_records(responses, envelope={"matchday": ("$.season.currentMatchday", "bigint")}, keep_empty=["competitions"], fitting=True)
    known = stored_scope(wh.table("raw_competitions"))
    landed = ingest.competition_ids(records).join(known, "competition_code", "left_anti").withColumn("skipped", F.lit(False))
    ids = [r["competition_id"] for r in known.unionByName(landed).filter(F.col("competition_code") == code).collect()]
    scope = spark.createDataFrame([(code, i, False) for i in ids], "competition_code string, competition_id long, skipped boolean")
    before = wh.table("raw_matches")
    matches = wh.write_version(incremental.refresh_matches(
        wh.table("raw_matches"), records.filter(F.col("resource") == "matches"), code, season, t),
        "raw_matches", version)
    scoped = records.filter(F.col("competition_code") == code)
    if season is not None:
        scoped = scoped.filter(F.col("season_year") == season)
    for table, job in (("raw_standings", ingest.ingest_standings), ("raw_top_scorers", ingest.ingest_top_scorers)):
        kept = wh.table(table)
        for cid in ids:
            kept = incremental.delete_competition_rows(kept, cid, season)
        new = ingest.raw_columns(job(scoped, kept, scope, t), RAW_SCHEMAS[table])
        wh.write_version(kept.unionByName(new), table, version)
    models = Models(wh.table)
    # Matches that left the scope count too, or their events would stay.
    in_either = [m.filter(incremental.match_scope(m, code, season)).select(F.col("id").alias("match_id")) for m in (before, matches)]
    changed = in_either[0].union(in_either[1]).distinct()
    in_scope = F.coalesce(F.col("competition_id").isin(ids) & (
        F.lit(True) if season is None else F.col("season_year") == season), F.lit(False))
    for name in FACTS:
        stored = wh.table(name)
        if stored is None:
            continue
        rebuilt = fact_update(name, None, models)
        if name == "fct_match_events":
            kept = stored.join(changed, "match_id", "left_anti")
            fresh = rebuilt.join(changed, "match_id", "left_semi")
        else:
            kept, fresh = stored.filter(~in_scope), rebuilt.filter(in_scope)
        wh.write_version(kept.select(*stored.columns).unionByName(fresh.select(*stored.columns)), name, version)
    return matches
