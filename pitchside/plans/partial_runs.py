"""Runs that cover a part of the daily work: one resource, or the marts without their broken rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.keys import surrogate_key
from pitchside.plans import ingest, quality, staging
from pitchside.plans.models import DIMENSIONS, FACTS, RAW_TABLES, Models
from pitchside.plans.runs import next_batch_micros, version_of
from pitchside.schemas import MART_CONTRACTS
from pitchside.sources import landing
from pitchside.sources.tables import Warehouse

ENVELOPE = {"matchday": ("$.season.currentMatchday", "bigint")}
RESOURCES = tuple(t.removeprefix("raw_") for t in RAW_TABLES)


def ingest_resource(spark: SparkSession, responses: DataFrame, wh: Warehouse, resource: str = "persons",
                    competition: str | None = None, season: int | None = None) -> DataFrame:
    """Ingest one resource, or all of them, and report what each raw table held and gained.

    Persons need the squads that name them, so their teams are ingested too.  A competition or season
    narrows the matches, teams, standings and scorers, and the persons to the squads of those teams.
    """
    if resource not in (*RESOURCES, "all"):
        raise ValueError(f"unknown resource {resource!r}; choose one of {', '.join(RESOURCES)} or all")
    covered = {"all": RESOURCES, "persons": ("teams", "persons")}.get(resource, (resource,))
    t = next_batch_micros(wh, responses)
    version = version_of(t)
    records = wh.write_version(landing.payload_records(responses, envelope=ENVELOPE, keep_empty=["competitions"], fitting=True), "_records", version, publish=False)
    scoped = records
    if competition is not None:
        scoped = scoped.filter(F.col("competition_code") == competition)
    if season is not None:
        scoped = scoped.filter(F.col("season_year") == season)
    stored = {name: wh.table(f"raw_{name}") for name in RESOURCES}
    before = {name: df.count() for name, df in stored.items()}

    def rows(name: str) -> DataFrame:
        if name in ("standings", "top_scorers"):
            return getattr(ingest, f"ingest_{name}")(scoped, stored[name], ingest.ingest_scope(spark, records), t)
        if name == "persons":
            return ingest.ingest_persons(records, ingest.missing_persons(ingest.squad_members(scoped), stored[name]), t)
        return getattr(ingest, f"ingest_{name}")(records if name in ("areas", "competitions") else scoped, stored[name], t)

    added = {name: wh.append(rows(name), f"raw_{name}", version).count() for name in covered}
    return spark.createDataFrame([(f"raw_{name}", before[name], added.get(name, 0)) for name in RESOURCES],
                                 "table_name string, rows_before bigint, rows_appended bigint")


def fact_keys(name: str, raw: DataFrame) -> DataFrame:
    """The keys that raw rows have in their fact, as text."""
    if name == "fct_matches":
        key = F.col("id").cast("string")
    elif name == "fct_standings":
        raw, key = staging.standings_entries(raw), surrogate_key(*staging.STANDINGS_KEY)
    else:
        key = surrogate_key("competition_id", "season_year", "player_id")
    return raw.select(key.alias("row_key")).filter(F.col("row_key").isNotNull()).distinct()


def _with_stamps(models: Models) -> dict[str, DataFrame]:
    """Every mart with ``_stamp``, by which the last of several rows with one key is chosen."""
    built = {name: models.model(name).withColumn("_stamp", F.lit(None).cast("timestamp")) for name in (*DIMENSIONS, *FACTS)}
    columns = {name: [c for c, _, _ in MART_CONTRACTS[name]] for name in built}
    built["dim_areas"] = models.stg_areas.groupBy(*columns["dim_areas"]).agg(F.max("_ingested_at").alias("_stamp"))
    built["dim_competitions"] = models.stg_competitions.select(*columns["dim_competitions"], F.col("_ingested_at").alias("_stamp"))
    dates = models.stg_competitions.groupBy(F.col("competition_id").alias("_id"), "current_season_start_date", "current_season_end_date").agg(F.max("_ingested_at").alias("_stamp"))
    same = (F.col("competition_id") == F.col("_id")) & F.col("start_date").eqNullSafe(F.col("current_season_start_date")) & F.col("end_date").eqNullSafe(F.col("current_season_end_date"))
    built["dim_seasons"] = models.dim_seasons.join(dates, same, "left").select(*columns["dim_seasons"], "_stamp")
    built["fct_match_events"] = models.current_events.withColumn("_stamp", F.lit(None).cast("timestamp"))
    return built


def publish_valid_marts(models: Models, wh: Warehouse, version: str) -> DataFrame:
    """Publish every mart without the rows that break a declared check; those go to ``quarantine_<mart>``.

    Of rows that share a unique key the last ingested stays.  Events go with their match.  Each row in
    quarantine names its ``broken_check``.  The checks run again on what is published, into ``quality_report``.
    """
    checks = [c for c in quality.declared_checks() if c.model in MART_CONTRACTS]
    published, counts = {}, []
    for mart, df in _with_stamps(models).items():
        columns = [c for c, _, _ in MART_CONTRACTS[mart]]
        broken = F.lit(None).cast("string")
        for c in (c for c in checks if c.model == mart and c.check_type != "unique"):
            col = F.col(c.columns[0])
            fails = col.isNull() if c.check_type == "not_null" else ~col.isin(*c.values)
            broken = F.coalesce(broken, F.when(fails, F.lit(f"{c.check_type}({c.column_list})")))
        df = df.withColumn("broken_check", broken)
        if mart == "fct_match_events":
            ids = published["fct_matches"].select("match_id", F.lit(True).alias("_kept"))
            df = df.join(ids, "match_id", "left").withColumn("broken_check", F.coalesce("broken_check", F.when(F.col("_kept").isNull(), "match not published")))
        for c in (c for c in checks if c.model == mart and c.check_type == "unique"):
            order = Window.partitionBy(*c.columns, F.col("broken_check").isNull()).orderBy(F.col("_stamp").desc_nulls_last(), *[F.col(x).desc_nulls_last() for x in columns])
            df = df.withColumn("_n", F.row_number().over(order)).withColumn("broken_check", F.coalesce("broken_check", F.when(F.col("_n") > 1, f"unique({c.column_list})")))
        checked = wh.write_version(df.select(*columns, "broken_check"), f"_checked_{mart}", version, publish=False)
        published[mart] = wh.write_version(checked.filter("broken_check IS NULL").select(*columns), mart, version)
        wh.write_version(checked.filter("broken_check IS NOT NULL"), f"quarantine_{mart}", version)
        counts.append(checked.agg(F.count("*").alias("built_rows"), F.count_if(F.col("broken_check").isNull()).alias("published_rows"),
                                  F.count("broken_check").alias("quarantined_rows")).select(F.lit(mart).alias("mart"), "*"))

    class Published(Models):
        def model(self, name: str) -> DataFrame:
            return published[name]

    wh.write_version(quality.quality_report(Published(wh.table), checks), "quality_report", version)
    return reduce(DataFrame.unionByName, counts)
