"""Entry points: one function per published query, each taking a session and a warehouse folder.

A warehouse folder holds the landing table ``api_responses`` and the seven raw tables, each
as ``<root>/<name>.parquet`` or as versioned folders (see ``sources.tables.Warehouse``).
Every function returns a lazy DataFrame over those tables; functions that must write
(streams, partitioned copies, runs) write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators import checks, incremental
from pitchside.plans import changes, coverage, daily, forecasts, ingest, intermediate, partial_runs, quality, reports, runs, trends
from pitchside.plans.models import RAW_TABLES, SHARED, Models
from pitchside.schemas import (CLUSTER_KEYS, FREE_PLAN_CODES, PARTITION_SOURCE, RAW_AREAS, RAW_COMPETITIONS,
                               MATCH_STATUSES, RAW_MATCHES, RAW_PERSONS, RAW_STANDINGS, RAW_TEAMS, RAW_TOP_SCORERS,
                               TABLE_SCHEMAS)
from pitchside.session import fresh_dir
from pitchside.sources import landing
from pitchside.sources.tables import Warehouse, write_partitioned
from pitchside.streaming import ingest as stream
from pitchside.streaming import live


def models(spark: SparkSession, root: str) -> Models:
    wh = Warehouse(spark, root)
    return Models(wh.table)


# Staging, intermediate and mart models (full builds).

def stg_areas(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_areas


def stg_competitions(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_competitions


def stg_matches(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_matches


def stg_teams(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_teams


def stg_persons(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_persons


def stg_standings(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_standings


def stg_top_scorers(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_top_scorers


def int_match_events(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).int_match_events


def int_match_events_ordinal(spark: SparkSession, root: str) -> DataFrame:
    return intermediate.int_match_events_ordinal(models(spark, root).stg_matches)


def int_competition_seasons(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).int_competition_seasons


def season_dates_from_matches(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return intermediate.competition_seasons_own_dates(m.raw("raw_matches"), m.stg_competitions)


def dim_areas(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_areas


def dim_competitions(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_competitions


def dim_teams(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_teams


def dim_persons(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_persons


def dim_seasons(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_seasons


def fct_matches(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fct_matches


def fct_standings(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fct_standings


def fct_top_scorers(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fct_top_scorers


def fct_match_events(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fct_match_events


# Reports.

def match_results(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return reports.match_results(m.fct_matches, m.dim_competitions, m.dim_teams)


def standings_report(spark: SparkSession, root: str, matchday: int | None = None) -> DataFrame:
    m = models(spark, root)
    return reports.standings_report(m.fct_standings, m.dim_competitions, m.dim_teams, matchday)


def top_scorers_report(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return reports.top_scorers_report(m.fct_top_scorers, m.dim_persons, m.dim_teams)


def top_k_scorers(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return reports.top_k_scorers(models(spark, root).stg_top_scorers, k)


def match_detail(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return reports.match_detail(m.fct_matches, m.fct_match_events, m.dim_persons)


def match_referees(spark: SparkSession, root: str) -> DataFrame:
    return reports.match_referees(models(spark, root).current_matches)


def team_statistics(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return reports.team_statistics(m.fct_matches, m.dim_teams)


def standings_by_matchday(spark: SparkSession, root: str) -> DataFrame:
    return trends.standings_by_matchday(models(spark, root).fct_matches)


def standings_movement(spark: SparkSession, root: str) -> DataFrame:
    return trends.standings_movement(Warehouse(spark, root).table("raw_standings"))


def scorer_progress(spark: SparkSession, root: str) -> DataFrame:
    return trends.scorer_progress(Warehouse(spark, root).table("raw_top_scorers"))


def match_results_by_round(spark: SparkSession, root: str) -> DataFrame:
    """Knockout ties of the daily ingest and of the separate cup backfill."""
    wh = Warehouse(spark, root)
    return trends.match_results_by_round(wh.table("raw_matches").unionByName(wh.table("raw_cup_matches")))


def player_season_statistics(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return trends.player_season_statistics(m.current_matches, m.dim_persons)


def club_history(spark: SparkSession, root: str) -> DataFrame:
    return trends.club_history(Warehouse(spark, root).table("raw_persons"))


def match_features(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.match_features(models(spark, root).fct_matches)


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.team_strength(models(spark, root).fct_matches)


def season_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.season_forecast(models(spark, root).fct_matches)


# Data quality.

def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(models(spark, root).materialize(SHARED, fresh_dir(spark, "quality")))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.reconcile_counts(models(spark, root))


def check_contract(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_contract(models(spark, root))



# Landing and ingest.  Each ingest query returns the rows its job would append to the raw
# table in one run over the whole landing table, stamped with the run's batch time.

def landed(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).table("api_responses")


def run_stamp_micros(spark: SparkSession, root: str) -> int:
    """Batch time of a run: one microsecond after the newest stamp in the landing table or any
    raw table, so each run's rows sort after everything stored and reruns are reproducible."""
    wh = Warehouse(spark, root)
    parts = [wh.table("api_responses").select(F.unix_micros("fetched_at").alias("t"))]
    parts += [wh.table(t).select(F.unix_micros("_ingested_at").alias("t")) for t in RAW_TABLES]
    latest = reduce(DataFrame.unionByName, parts).agg(F.max("t")).first()[0]
    return (latest or 0) + 1


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_payloads(landed(spark, root))


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    return landing.payload_rejects(landed(spark, root))


def _records(spark: SparkSession, root: str, *resources: str, envelope=None, keep_empty=()) -> DataFrame:
    return landing.payload_records(landed(spark, root), list(resources) or None, envelope, keep_empty, fitting=True)


def _standings_records(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root, "standings", envelope={"matchday": ("$.season.currentMatchday", "bigint")})


def ingest_areas(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest.raw_columns(ingest.ingest_areas(_records(spark, root, "areas"), wh.table("raw_areas"),
                                                  run_stamp_micros(spark, root)), RAW_AREAS)


def ingest_competitions(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest.raw_columns(ingest.ingest_competitions(
        _records(spark, root, "competitions"), wh.table("raw_competitions"), run_stamp_micros(spark, root)),
        RAW_COMPETITIONS)


def ingest_matches(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest.raw_columns(ingest.ingest_matches(_records(spark, root, "matches"), wh.table("raw_matches"),
                                                    run_stamp_micros(spark, root)), RAW_MATCHES)


def ingest_teams(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest.raw_columns(ingest.ingest_teams(_records(spark, root, "teams"), wh.table("raw_teams"),
                                                  run_stamp_micros(spark, root)), RAW_TEAMS)


def squad_members(spark: SparkSession, root: str) -> DataFrame:
    return ingest.squad_members(_records(spark, root, "teams"))


def missing_persons(spark: SparkSession, root: str) -> DataFrame:
    return ingest.missing_persons(squad_members(spark, root), Warehouse(spark, root).table("raw_persons"))


def ingest_persons(spark: SparkSession, root: str) -> DataFrame:
    return ingest.raw_columns(ingest.ingest_persons(_records(spark, root, "persons"),
                                                    missing_persons(spark, root),
                                                    run_stamp_micros(spark, root)), RAW_PERSONS)


def persons_without_details(spark: SparkSession, root: str) -> DataFrame:
    """Squad members that raw persons lacks and no usable response describes."""
    return ingest.persons_without_details(_records(spark, root, "persons"), missing_persons(spark, root))


def discover_seasons(spark: SparkSession, root: str) -> DataFrame:
    return ingest.discover_seasons(_records(spark, root, "competition"))


def ingest_scope(spark: SparkSession, root: str, codes=FREE_PLAN_CODES, competition: str | None = None,
                 season: int | None = None) -> DataFrame:
    return ingest.ingest_scope(spark, _records(spark, root, "competitions", "competition", keep_empty=["competitions"]), codes,
                               competition, season)


def backfill_coverage(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return coverage.backfill_coverage(ingest_scope(spark, root), models(spark, root).fct_matches, wh.table("raw_teams"),
                                      wh.table("raw_standings"), wh.table("raw_top_scorers"))


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    return coverage.refetch_plan(landed(spark, root), _records(spark, root, "teams", "persons"),
                                 Warehouse(spark, root).table("raw_persons"), models(spark, root).current_matches)


def ingest_standings(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest.raw_columns(ingest.ingest_standings(
        _standings_records(spark, root), wh.table("raw_standings"), ingest_scope(spark, root),
        run_stamp_micros(spark, root)), RAW_STANDINGS)


def ingest_top_scorers(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest.raw_columns(ingest.ingest_top_scorers(
        _records(spark, root, "top_scorers"), wh.table("raw_top_scorers"), ingest_scope(spark, root),
        run_stamp_micros(spark, root)), RAW_TOP_SCORERS)


def append_changed_matches(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest.raw_columns(ingest.append_changed_matches(
        _records(spark, root, "matches"), wh.table("raw_matches"), run_stamp_micros(spark, root)), RAW_MATCHES)


def append_changed_standings(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest.raw_columns(ingest.append_changed_standings(
        _standings_records(spark, root), wh.table("raw_standings"), ingest_scope(spark, root),
        run_stamp_micros(spark, root)), RAW_STANDINGS)


def append_changed_top_scorers(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest.raw_columns(ingest.append_changed_top_scorers(
        _records(spark, root, "top_scorers"), wh.table("raw_top_scorers"), ingest_scope(spark, root),
        run_stamp_micros(spark, root)), RAW_TOP_SCORERS)


def appended_by_job(spark: SparkSession, root: str, wh: Warehouse | None = None) -> dict[str, DataFrame]:
    """The rows every ingest job appends in one run (with their source response ids) to ``wh``, or else to ``root``."""
    wh = wh or Warehouse(spark, root)
    t = run_stamp_micros(spark, root)
    records = landing.payload_records(landed(spark, root),
                                      envelope={"matchday": ("$.season.currentMatchday", "bigint")}, fitting=True)
    records = Warehouse(spark, fresh_dir(spark, "records")).write_version(records, "_records", "0", publish=False)
    scope = ingest.ingest_scope(spark, records)
    standings = records
    missing = ingest.missing_persons(ingest.squad_members(records), wh.table("raw_persons"))
    return {
        "raw_areas": ingest.ingest_areas(records, wh.table("raw_areas"), t),
        "raw_competitions": ingest.ingest_competitions(records, wh.table("raw_competitions"), t),
        "raw_matches": ingest.ingest_matches(records, wh.table("raw_matches"), t),
        "raw_teams": ingest.ingest_teams(records, wh.table("raw_teams"), t),
        "raw_persons": ingest.ingest_persons(records, missing, t),
        "raw_standings": ingest.ingest_standings(standings, wh.table("raw_standings"), scope, t),
        "raw_top_scorers": ingest.ingest_top_scorers(records, wh.table("raw_top_scorers"), scope, t),
    }


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    responses = landed(spark, root)
    appended = appended_by_job(spark, root)
    return ingest.ingest_summary(responses, landing.payload_rejects(responses),
                                 landing.payload_records(responses), list(appended.values()))


def max_season_ingested(spark: SparkSession, root: str, table: str = "raw_standings") -> DataFrame:
    """Latest stored season per competition of a raw table keyed by competition id."""
    return incremental.max_per_group(Warehouse(spark, root).table(table), "competition_id", "season_year", "max_season_year")


def high_water_mark(spark: SparkSession, root: str, table: str = "raw_matches") -> DataFrame:
    return incremental.high_water_mark(Warehouse(spark, root).table(table))


# Writes, streams and runs.  Each works in a new folder below the session's shared
# checkpoint folder, reads ``root`` only, and returns what it wrote.

def _scratch_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, label), seed=root)


def write_raw_partitioned(spark: SparkSession, root: str, table: str = "raw_matches") -> DataFrame:
    """A raw table written day-partitioned and id-clustered, read back with its types."""
    src = Warehouse(spark, root).table(table)
    path = f"{fresh_dir(spark, 'partitioned')}/{table}"
    write_partitioned(src, path, PARTITION_SOURCE[table], CLUSTER_KEYS[table], mode="ignore")
    schema = T.StructType([*TABLE_SCHEMAS[table].fields, T.StructField("day", T.DateType(), True)])
    return spark.read.schema(schema).parquet(path)


def stream_ingest_matches(spark: SparkSession, root: str) -> DataFrame:
    """Rows the match stream appends when it consumes the landing table until caught up."""
    wh = _scratch_warehouse(spark, root, "stream-matches")
    stream.stream_ingest_matches(spark, f"{root}/api_responses.parquet", wh, f"{wh.root}/_checkpoint")
    return stream.appended_rows(spark, wh, "raw_matches")


def stream_ingest_all(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of all micro-batches of the whole ingest, run as a stream over the landing table."""
    wh = _scratch_warehouse(spark, root, "stream-all")
    stream.stream_ingest_all(spark, f"{root}/api_responses.parquet", wh, f"{wh.root}/_checkpoint")
    return wh.table("stream_summaries")


def live_results(spark: SparkSession, root: str) -> DataFrame:
    """Current match states after a stream over the responses of two days."""
    wh = Warehouse(spark, fresh_dir(spark, "live"))
    live.follow_matches(spark, [f"{root}/{day}.parquet" for day in ("api_responses", "next_responses")], wh, f"{wh.root}/_checkpoint")
    return live.live_results(wh)


def ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """Summary of one ingest run of every resource over the landing table."""
    wh = _scratch_warehouse(spark, root, "ingest-run")
    responses = wh.table("api_responses")
    return runs.ingest_run(spark, responses, wh, runs.next_batch_micros(wh, responses))


def ingest_resource(spark: SparkSession, root: str, resource: str = "persons", competition: str | None = None,
                    season: int | None = None) -> DataFrame:
    """What each raw table gained when one resource was ingested from the landing table."""
    wh = _scratch_warehouse(spark, root, "ingest-resource")
    return partial_runs.ingest_resource(spark, wh.table("api_responses"), wh, resource, competition, season)


def apply_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys that the following day's responses inserted or replaced."""
    wh = _scratch_warehouse(spark, root, "next-day")
    return changes.apply_responses(spark, wh.table("next_responses"), wh)


def publish_valid_marts(spark: SparkSession, root: str) -> DataFrame:
    """Built, published and quarantined rows of each mart."""
    wh = _scratch_warehouse(spark, root, "valid-marts")
    return partial_runs.publish_valid_marts(Models(wh.table), wh, runs.version_of(0))


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Rows, checks and published rows of all 18 models after one build from the stored raw tables."""
    return daily.build_marts(_scratch_warehouse(spark, root, "build"), runs.version_of(0))


def run_daily(spark: SparkSession, root: str) -> DataFrame:
    """What every table held and gained on two days in a row."""
    wh = _scratch_warehouse(spark, root, "daily")
    daily.run_daily(spark, wh.table("api_responses"), wh)
    return daily.run_daily(spark, wh.table("next_responses"), wh)


def response_log(spark: SparkSession, root: str) -> DataFrame:
    """What became of every response of two days in a row."""
    wh = _scratch_warehouse(spark, root, "response-log")
    for day in ("api_responses", "next_responses"):
        daily.take_in(spark, wh.table(day), wh)
    return wh.table("response_log")


def refresh_facts(spark: SparkSession, root: str, code: str = "PL", season: int = 2026) -> DataFrame:
    """Fact keys changed by a full refresh of one season from the following day's responses."""
    wh = _scratch_warehouse(spark, root, "refresh-facts")
    return changes.refresh_facts(spark, wh.table("next_responses"), wh, code, season)


def run_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after a backfill from the landing table into an empty warehouse."""
    wh = Warehouse(spark, fresh_dir(spark, "backfill"))
    responses = Warehouse(spark, root).table("api_responses")
    return runs.run_backfill(spark, responses, wh)


# Generic checks, each on the instance the published report uses.

def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Match ids stored in more than one staged row."""
    return checks.check_unique(models(spark, root).stg_matches, "match_id")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged standings rows without a matchday."""
    return checks.check_not_null(models(spark, root).stg_standings, "matchday")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged match statuses outside the documented list."""
    return checks.check_accepted_values(models(spark, root).stg_matches, "status", MATCH_STATUSES)


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Competition seasons that occur more than once in the per-season match counts."""
    return checks.check_unique_combination(models(spark, root).int_competition_seasons,
                                           ["competition_id", "season_year"])
