"""Jobs that store their result and return the rows as read back from the table.

``root`` holds the tables that a job reads.  ``into`` names the warehouse folder that it changes.
Give ``root`` again to keep the change: an append then writes only the new rows.  By default the
job leaves ``root`` alone and works on a new warehouse below the session's shared folder, which
starts from the tables of ``root``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.plans import quality, runs
from pitchside.plans.models import DIMENSIONS, RAW_TABLES, Models
from pitchside.session import fresh_dir
from pitchside.sources.tables import Warehouse


def _target(spark: SparkSession, root: str, into: str | None, label: str) -> Warehouse:
    return Warehouse(spark, into or fresh_dir(spark, label), seed=root)


def append_rows(spark: SparkSession, root: str, into: str | None, table: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to a raw table and return them."""
    return _target(spark, root, into, table).append(rows, table, runs.version_of(0))


def replace_mart(spark: SparkSession, root: str, into: str | None, name: str) -> DataFrame:
    """Build a mart in full, make it the current version of its table, and return its published columns.

    Facts keep the ingest stamp of each row in the table, where later increments look for it.
    """
    wh, source = _target(spark, root, into, name), Models(Warehouse(spark, root).table)
    rows = source.model(name) if name in DIMENSIONS else runs.fact_update(name, None, source)
    wh.write_version(rows, name, runs.version_of(0))
    return runs.published_view(wh, name)


# Ingest: each appends what the landing table has and the raw table lacks.

def ingest_areas(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return append_rows(spark, root, into, "raw_areas", jobs.ingest_areas(spark, root))


def ingest_competitions(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return append_rows(spark, root, into, "raw_competitions", jobs.ingest_competitions(spark, root))


def ingest_matches(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return append_rows(spark, root, into, "raw_matches", jobs.ingest_matches(spark, root))


def ingest_teams(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return append_rows(spark, root, into, "raw_teams", jobs.ingest_teams(spark, root))


def ingest_persons(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Append person details, and keep the squad members that have none in ``persons_without_details``."""
    wh = _target(spark, root, into, "raw_persons")
    version, skipped = runs.version_of(0), jobs.persons_without_details(spark, root)
    new = wh.append(jobs.ingest_persons(spark, root), "raw_persons", version)
    wh.write_version(skipped, "persons_without_details", version)
    return new


def ingest_standings(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return append_rows(spark, root, into, "raw_standings", jobs.ingest_standings(spark, root))


def ingest_top_scorers(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return append_rows(spark, root, into, "raw_top_scorers", jobs.ingest_top_scorers(spark, root))


def append_changed_matches(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return append_rows(spark, root, into, "raw_matches", jobs.append_changed_matches(spark, root))


def append_changed_standings(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return append_rows(spark, root, into, "raw_standings", jobs.append_changed_standings(spark, root))


def append_changed_top_scorers(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return append_rows(spark, root, into, "raw_top_scorers", jobs.append_changed_top_scorers(spark, root))


# Marts: each replaces its whole table.

def dim_areas(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return replace_mart(spark, root, into, "dim_areas")


def dim_competitions(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return replace_mart(spark, root, into, "dim_competitions")


def dim_teams(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return replace_mart(spark, root, into, "dim_teams")


def dim_persons(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return replace_mart(spark, root, into, "dim_persons")


def dim_seasons(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return replace_mart(spark, root, into, "dim_seasons")


def fct_matches(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return replace_mart(spark, root, into, "fct_matches")


def fct_standings(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return replace_mart(spark, root, into, "fct_standings")


def fct_top_scorers(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return replace_mart(spark, root, into, "fct_top_scorers")


def fct_match_events(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return replace_mart(spark, root, into, "fct_match_events")


# Reports that a run leaves behind.

def payload_rejects(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Put rejected responses that are not there yet into quarantine and return the whole quarantine."""
    wh, rejects = _target(spark, root, into, "payload_rejects"), jobs.payload_rejects(spark, root)
    if (known := wh.table("payload_rejects")) is not None:
        rejects = rejects.join(known.select("response_id"), "response_id", "left_anti").select(*known.columns)
    wh.append(rejects, "payload_rejects", runs.version_of(0))
    return wh.table("payload_rejects")


def ingest_summary(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return _target(spark, root, into, "ingest_summary").write_version(jobs.ingest_summary(spark, root), "ingest_summary", runs.version_of(0))


def quality_report(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    return _target(spark, root, into, "quality_report").write_version(jobs.quality_report(spark, root), "quality_report", runs.version_of(0))


def rerun_counts(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Ingest the landing table twice; store and return what each raw table held before and after the rerun."""
    def count(table: str) -> DataFrame:
        return wh.table(table).agg(F.count("*").alias("n")).select(F.lit(table).alias("table_name"), "n")

    counts = []
    for _ in range(2):
        version = runs.version_of(0)
        for table, rows in jobs.appended_by_job(spark, root, wh).items():
            wh.append(rows, table, version)
        counts.append(reduce(DataFrame.unionByName, map(count, RAW_TABLES)))
    before, after = counts
    rows = before.withColumnRenamed("n", "rows_before").join(after.withColumnRenamed("n", "rows_after"), "table_name")
    return wh.write_version(rows.withColumn("equal", F.col("rows_before") == F.col("rows_after")), "rerun_counts", runs.version_of(0))


def reconcile_counts(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Compare each fact with its source keys, and store in ``rerun_counts`` that a repeated ingest adds no raw rows."""
    wh = _target(spark, root, into, "reconcile_counts")
    rerun_counts(spark, root, wh)
    return wh.write_version(jobs.reconcile_counts(spark, root), "reconcile_counts", runs.version_of(0))


def check_contract(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Count orphans of the declared relationships, and store differing mart columns in ``contract_mismatches``."""
    wh, version = _target(spark, root, into, "check_contract"), runs.version_of(0)
    wh.write_version(quality.contract_mismatches(spark, jobs.models(spark, root)), "contract_mismatches", version)
    return wh.write_version(jobs.check_contract(spark, root), "check_contract", version)
