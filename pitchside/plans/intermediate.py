"""Intermediate models: the event table unnested from matches and the per-season match counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.json import parse_text
from pitchside.functions.keys import surrogate_key

_REF = "struct<id: string>"
GOALS = f"array<struct<minute: string, type: string, team: {_REF}, scorer: {_REF}, assist: {_REF}>>"
BOOKINGS = f"array<struct<minute: string, card: string, team: {_REF}, player: {_REF}>>"
SUBSTITUTIONS = f"array<struct<minute: string, team: {_REF}, playerIn: {_REF}, playerOut: {_REF}>>"

EVENT_ARRAY = ("array<struct<event_type: string, minute: bigint, person_id: bigint, team_id: bigint, "
               "detail: string, additional_person_id: bigint>>")

EVENT_COLUMNS = ["event_id", "match_id", "event_type", "minute", "person_id", "team_id", "detail",
                 "additional_person_id"]


def _event(kind: str, e: Column, person: Column, detail: Column, other: Column) -> Column:
    return F.struct(F.lit(kind).alias("event_type"),
                    e["minute"].cast("long").alias("minute"),
                    person.cast("long").alias("person_id"),
                    e["team"]["id"].cast("long").alias("team_id"),
                    detail.alias("detail"),
                    other.cast("long").alias("additional_person_id"))


def event_array(goals: str = "goals", bookings: str = "bookings",
                substitutions: str = "substitutions") -> Column:
    """All events of one match row as one array: goals, then bookings, then substitutions.

    Each branch is parsed from its JSON text, mapped to the common event shape and
    coalesced to an empty array (``concat`` is NULL if any input is), so one scan and one
    explode cover all three; a NULL, 'null' or empty array contributes nothing.
    """
    g = F.transform(parse_text(goals, GOALS), lambda e: _event(
        "GOAL", e, e["scorer"]["id"], e["type"], e["assist"]["id"]))
    b = F.transform(parse_text(bookings, BOOKINGS), lambda e: _event(
        "BOOKING", e, e["player"]["id"], e["card"], F.lit(None).cast("string")))
    s = F.transform(parse_text(substitutions, SUBSTITUTIONS), lambda e: _event(
        "SUBSTITUTION", e, e["playerIn"]["id"], F.lit("Substitution"), e["playerOut"]["id"]))
    empty = F.array().cast(EVENT_ARRAY)
    return F.concat(F.coalesce(g, empty), F.coalesce(b, empty), F.coalesce(s, empty))


def event_id() -> Column:
    return surrogate_key("match_id", "event_type", "minute", "person_id")


def int_match_events(matches: DataFrame, keep_ingested_at: bool = False) -> DataFrame:
    """One row per goal, booking and substitution of every match row, with a hashed event id.

    ``matches`` needs match_id and the three event arrays as JSON text; with
    ``keep_ingested_at`` each event keeps its match row's stamp.  Identical events share an id.
    """
    extra = ["_ingested_at"] if keep_ingested_at else []
    rows = matches.select("match_id", *extra, F.inline(event_array()))
    return rows.select(event_id().alias("event_id"), *EVENT_COLUMNS[1:], *extra)


def int_match_events_ordinal(matches: DataFrame) -> DataFrame:
    """Events whose ids are unique within a match row: the k-th copy (k >= 2) of an event with
    the same (type, minute, person), NULLs equal, gets the plain id followed by '-k'.

    The ordinal is computed inside each row's event array with higher-order functions,
    so no row id, shuffle or window is needed.
    """
    def same(a: Column, b: Column) -> Column:
        return (a["event_type"].eqNullSafe(b["event_type"]) & a["minute"].eqNullSafe(b["minute"])
                & a["person_id"].eqNullSafe(b["person_id"]))

    numbered = F.transform(F.col("_events"), lambda e, i: F.struct(
        e.alias("e"),
        (F.size(F.filter(F.slice(F.col("_events"), 1, i), lambda p: same(p, e))) + 1).alias("k")))
    rows = (matches.select("match_id", event_array().alias("_events"))
            .select("match_id", F.inline(numbered)))
    plain = surrogate_key("match_id", F.col("e.event_type"), F.col("e.minute"), F.col("e.person_id"))
    return rows.select(
        F.when(F.col("k") == 1, plain).otherwise(F.concat(plain, F.lit("-"), F.col("k").cast("string")))
         .alias("event_id"),
        "match_id", "e.event_type", "e.minute", "e.person_id", "e.team_id", "e.detail",
        "e.additional_person_id")


def without_ordinals(events: DataFrame) -> DataFrame:
    """Events of ``int_match_events_ordinal`` with the id that identical events share."""
    return events.withColumn("event_id", F.substring_index("event_id", "-", 1))


SEASON_KEY = ["competition_id", "season_year"]


def _attach_competition(counts: DataFrame, competitions: DataFrame, dates_from_competition: bool) -> DataFrame:
    comp = competitions.select(
        F.col("competition_id").alias("_cid"), F.col("name").alias("competition_name"),
        F.col("code").alias("competition_code"), "area_id",
        F.col("current_season_start_date").alias("_start"), F.col("current_season_end_date").alias("_end"))
    joined = counts.join(comp, counts["competition_id"] == comp["_cid"], "left")
    start = F.col("_start") if dates_from_competition else F.col("season_start_date")
    end = F.col("_end") if dates_from_competition else F.col("season_end_date")
    return joined.select("competition_id", "competition_name", "competition_code", "season_year",
                         start.alias("season_start_date"), end.alias("season_end_date"),
                         "match_count", "area_id")


def int_competition_seasons(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Match rows counted per (competition, season), every status and repeat included, NULL
    keys forming groups; then the competition's name, code, area and current-season dates.

    The count is taken before the join, so the join sees one row per season, not per match.
    """
    counts = matches.groupBy(*SEASON_KEY).agg(F.count(F.lit(1)).alias("match_count"))
    return _attach_competition(counts, competitions, dates_from_competition=True)


def competition_seasons_own_dates(raw_matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """As int_competition_seasons, but each season's dates are the smallest start and the
    greatest end date found in its own matches' season JSON."""
    comp = parse_text("competition", "id string")
    season = parse_text("season", "startDate string, endDate string")
    rows = raw_matches.select(
        comp["id"].cast("long").alias("competition_id"),
        F.substring(season["startDate"], 1, 4).cast("long").alias("season_year"),
        season["startDate"].cast("date").alias("_s"), season["endDate"].cast("date").alias("_e"))
    counts = rows.groupBy(*SEASON_KEY).agg(
        F.count(F.lit(1)).alias("match_count"),
        F.min("_s").alias("season_start_date"), F.max("_e").alias("season_end_date"))
    return _attach_competition(counts, competitions, dates_from_competition=False)
