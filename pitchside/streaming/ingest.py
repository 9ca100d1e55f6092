"""Stream landed responses into the raw tables.

The landing table is read as a file stream in arrival order.  Each micro-batch runs the
batch ingest through ``foreachBatch``: keys already stored live in the raw table itself, so
the stream keeps no state store, a replayed micro-batch appends nothing, and a restart from
the checkpoint resumes without loss or duplicates.  ``trigger(availableNow=True)`` consumes
what has landed and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans import ingest
from pitchside.plans.runs import ingest_run
from pitchside.schemas import API_RESPONSES, RAW_MATCHES, RAW_SCHEMAS
from pitchside.sources import landing
from pitchside.sources.tables import Warehouse, is_file


def landing_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing table as a file stream.  A landing folder is watched as a whole; a single
    landing file is watched through its folder with a filter on its name."""
    reader = spark.readStream.schema(API_RESPONSES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _batch_micros(wh: Warehouse, batch: DataFrame, table: str) -> int:
    """One microsecond after the newest stamp stored in ``table`` or fetched in the batch."""
    stored = wh.table(table).select(F.unix_micros("_ingested_at").alias("t"))
    fetched = batch.select(F.unix_micros("fetched_at").alias("t"))
    return (stored.unionByName(fetched).agg(F.max("t")).first()[0] or 0) + 1


def stream_ingest_matches(spark: SparkSession, landing_path: str, wh: Warehouse, checkpoint: str,
                          files_per_trigger: int | None = None) -> None:
    """Append landed match records whose id is not stored yet, one stamp per micro-batch;
    rejected responses go to the ``payload_rejects`` quarantine table.  Runs until caught up."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Named for the batch: a replay finds what it appended before.
        run = f"matches-{batch_id:012d}"
        matches = batch.filter(F.col("resource") == "matches")
        wh.append(landing.payload_rejects(matches), "payload_rejects", run)
        t = _batch_micros(wh, matches, "raw_matches")
        new = ingest.ingest_matches(landing.payload_records(matches, ["matches"], fitting=True), wh.table("raw_matches"), t)
        wh.append(new, "raw_matches", run)

    query = (landing_stream(spark, landing_path, files_per_trigger).writeStream
             .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_ingest_all(spark: SparkSession, landing_path: str, wh: Warehouse, checkpoint: str,
                      files_per_trigger: int | None = None) -> None:
    """The whole ingest as a stream: every micro-batch is one ingest run over the responses
    that arrived in it, with its own batch time and summary."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        responses = batch.persist()
        try:
            stored = [wh.table(t).select(F.unix_micros("_ingested_at").alias("t"))
                      for t in ("raw_matches", "raw_teams", "raw_persons", "raw_standings", "raw_top_scorers",
                                "raw_areas", "raw_competitions")]
            union = responses.select(F.unix_micros("fetched_at").alias("t"))
            for s in stored:
                union = union.unionByName(s)
            t = (union.agg(F.max("t")).first()[0] or 0) + 1
            if responses.limit(1).count():
                summary = ingest_run(spark, responses, wh, t).withColumn("batch", F.lit(batch_id))
                wh.append(summary, "stream_summaries", f"all-{batch_id:012d}")
        finally:
            responses.unpersist()

    query = (landing_stream(spark, landing_path, files_per_trigger).writeStream
             .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def appended_rows(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """Every row that this warehouse appended to ``table`` since it started."""
    paths, schema = wh.appended(table), RAW_SCHEMAS[table]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
