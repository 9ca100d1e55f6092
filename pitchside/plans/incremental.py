"""Incremental maintenance of the facts: each fact keeps its own high-water mark.

A fact is stored with the ``_ingested_at`` of the staged row each fact row came from (the
published view drops it).  An update reads the stored fact's greatest stamp, takes the
staged rows stamped strictly after it (the bound is a literal, so it prunes the raw scan),
builds the fact over just those rows and merges them in.  The result is written to a new
location, never over the version being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.dedup import latest_by_key
from pitchside.operators.incremental import merge_upsert, replace_groups, since_watermark, watermark_micros
from pitchside.operators.scope import delete_scope
from pitchside.plans import ingest, marts, staging
from pitchside.plans.intermediate import int_match_events


def incremental_fct_matches(stored: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Stored match fact merged with the latest row per match among rows newer than its mark.

    A late row stamped at or before the mark is never loaded.  Applying any split of the
    rows into batches in stamp order gives the full build.
    """
    wm = watermark_micros(stored)
    batch = marts.fct_matches(since_watermark(stg_matches, wm), keep_ingested_at=True)
    if wm is None:
        return batch
    return merge_upsert(stored, batch, ["match_id"], check_unique=False)


def incremental_fct_match_events(stored: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Stored events, minus every event of a match stored again after the fact's own mark,
    plus the events of each such match's latest new row.

    Events are replaced per match rather than merged per event id, so colliding event ids
    (two equal events in one minute) cannot break the update.
    """
    wm = watermark_micros(stored)
    new = since_watermark(stg_matches, wm).filter(F.col("match_id").isNotNull())
    latest = latest_by_key(new, ["match_id"]).select("match_id", "goals", "bookings", "substitutions",
                                                     "_ingested_at")
    batch = int_match_events(latest, keep_ingested_at=True)
    if wm is None:
        return batch
    return replace_groups(stored, batch, ["match_id"], new.select("match_id"))


def incremental_fct_standings(stored: DataFrame, raw_standings: DataFrame) -> DataFrame:
    """Stored standings minus the ids rebuilt from raw rows stamped after the mark, plus those."""
    wm = watermark_micros(stored)
    batch = marts.fct_standings(staging.stg_standings(since_watermark(raw_standings, wm)), keep_ingested_at=True)
    if wm is None:
        return batch
    return merge_upsert(stored, batch, ["standing_id"], check_unique=False)


def incremental_fct_top_scorers(stored: DataFrame, raw_top_scorers: DataFrame) -> DataFrame:
    """Stored scorers minus the ids rebuilt from raw rows stamped after the mark, plus those,
    so a goal count stored later replaces the earlier one."""
    wm = watermark_micros(stored)
    batch = marts.fct_top_scorers(staging.stg_top_scorers(since_watermark(raw_top_scorers, wm)),
                                  keep_ingested_at=True)
    if wm is None:
        return batch
    return merge_upsert(stored, batch, ["scorer_id"], check_unique=False)


def match_scope(raw_matches: DataFrame, code: str, season: int | None = None):
    """Condition for raw match rows of one competition code (and season start year)."""
    comp = F.get_json_object("competition", "$.code")
    year = F.substring(F.get_json_object("season", "$.startDate"), 1, 4).cast("long")
    cond = comp == F.lit(code)
    if season is not None:
        cond = cond & (year == F.lit(season))
    return cond


def refresh_matches(raw_matches: DataFrame, match_records: DataFrame, code: str, season: int | None,
                    batch_micros: int) -> DataFrame:
    """Raw matches after a full refresh of one competition (and season): rows in scope are
    removed, rows whose scope is unknown stay, and the scope's landed records are ingested
    again against what remains."""
    if not code:
        raise ValueError("a full refresh needs a competition code")
    kept = raw_matches.filter(~F.coalesce(match_scope(raw_matches, code, season), F.lit(False)))
    landed = match_records.filter(F.col("competition_code") == code)
    if season is not None:
        landed = landed.filter(F.col("season_year") == season)
    new = ingest.raw_columns(ingest.ingest_matches(landed, kept, batch_micros), raw_matches.schema)
    return kept.unionByName(new)


def delete_competition_rows(raw: DataFrame, competition_id, season_year=None) -> DataFrame:
    """A raw table keyed by competition id with one competition (and season) removed."""
    return delete_scope(raw, competition_id, season_year)
