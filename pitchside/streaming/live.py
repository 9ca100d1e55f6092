"""Current match states, kept from a stream of landed responses.

Each micro-batch appends the latest state it brings of every match, and readers take the latest of all.
So nothing depends on the order of arrival, no state store has to hold every match, and a replayed
micro-batch finds what it appended before.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.json import variant_field
from pitchside.functions.keys import season_year_of
from pitchside.plans.runs import version_of
from pitchside.schemas import MATCH_STATES
from pitchside.sources import landing
from pitchside.sources.tables import Warehouse
from pitchside.streaming.ingest import landing_stream


def _latest(states: DataFrame) -> DataFrame:
    """The state of each match that was fetched last, taken whole."""
    order = F.struct("fetched_at", "response_id", "ordinal")
    return states.groupBy("match_id").agg(F.max_by(F.struct(*MATCH_STATES.names[1:]), order).alias("s")).select("match_id", "s.*")


def _states(parsed: DataFrame) -> DataFrame:
    def field(path: str, dtype: str = "string"):
        return variant_field("record", path, dtype)

    return parsed.select(
        field("$.id", "bigint").alias("match_id"), field("$.competition.code").alias("competition_code"),
        season_year_of(field("$.season.startDate")).alias("season_year"), field("$.status").alias("status"),
        field("$.utcDate").try_cast("timestamp").alias("utc_date"), field("$.homeTeam.id", "bigint").alias("home_team_id"),
        field("$.awayTeam.id", "bigint").alias("away_team_id"), field("$.score.fullTime.home", "bigint").alias("home_score_full"),
        field("$.score.fullTime.away", "bigint").alias("away_score_full"), field("$.score.winner").alias("winner"),
        *MATCH_STATES.names[-3:])


def follow_matches(spark: SparkSession, landing_paths: Sequence[str], wh: Warehouse, checkpoint: str,
                   files_per_trigger: int | None = None) -> None:
    """Take in what landed since the last call, from all ``landing_paths`` as one stream.

    A response that is unusable, or holds a value that does not fit its column, goes to ``payload_rejects``
    once and changes no match.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        run = f"live-{batch_id:012d}"
        parsed = landing.parsed_records(batch.filter(F.col("resource") == "matches")).persist()
        try:
            bad = F.col("reason").isNotNull() | F.col("failed")
            rejects = parsed.filter(bad).withColumn("reason", F.coalesce("reason", F.lit("unfit_value")))
            rejects = rejects.select(*landing.CONTEXT, "reason").dropDuplicates(["response_id"])
            if (known := wh.table("payload_rejects")) is not None:
                rejects = rejects.join(known.select("response_id"), "response_id", "left_anti").select(*rejects.columns)
            wh.append(rejects, "payload_rejects", run)
            wh.append(_latest(_states(parsed.filter(~bad)).filter(F.col("match_id").isNotNull())), "match_states", run)
        finally:
            parsed.unpersist()

    streams = [landing_stream(spark, path, files_per_trigger) for path in landing_paths]
    query = (reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def live_results(wh: Warehouse) -> DataFrame:
    """The current state of every match."""
    return _latest(wh.table("match_states", MATCH_STATES)).drop("response_id", "ordinal")


def compact_states(wh: Warehouse) -> None:
    """Replace the states appended so far by the latest of each match, so that readers scan less."""
    wh.write_version(_latest(wh.table("match_states", MATCH_STATES)), "match_states", version_of(0))
