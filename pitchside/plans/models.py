"""The model graph: every staging, intermediate and mart model derived lazily from the raw tables.

Each property is built once per ``Models`` object and reused, so Catalyst sees the whole
raw-to-mart lineage as one plan per action.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from pitchside.plans import intermediate, marts, staging

RAW_TABLES = ("raw_areas", "raw_competitions", "raw_matches", "raw_teams", "raw_persons", "raw_standings",
              "raw_top_scorers")


class Models:
    """Lazy models over a mapping of raw table name to DataFrame."""

    def __init__(self, raw: Mapping[str, DataFrame] | Callable[[str], DataFrame]):
        self._raw = raw

    def raw(self, name: str) -> DataFrame:
        return self._raw(name) if callable(self._raw) else self._raw[name]

    @cached_property
    def stg_areas(self) -> DataFrame:
        return staging.stg_areas(self.raw("raw_areas"))

    @cached_property
    def stg_competitions(self) -> DataFrame:
        return staging.stg_competitions(self.raw("raw_competitions"))

    @cached_property
    def stg_matches(self) -> DataFrame:
        return staging.stg_matches(self.raw("raw_matches"))

    @cached_property
    def stg_teams(self) -> DataFrame:
        return staging.stg_teams(self.raw("raw_teams"))

    @cached_property
    def stg_persons(self) -> DataFrame:
        return staging.stg_persons(self.raw("raw_persons"))

    @cached_property
    def stg_standings(self) -> DataFrame:
        return staging.stg_standings(self.raw("raw_standings"))

    @cached_property
    def stg_top_scorers(self) -> DataFrame:
        return staging.stg_top_scorers(self.raw("raw_top_scorers"))

    @cached_property
    def int_match_events(self) -> DataFrame:
        return intermediate.int_match_events(self.stg_matches)

    @cached_property
    def int_competition_seasons(self) -> DataFrame:
        return intermediate.int_competition_seasons(self.stg_matches, self.stg_competitions)

    @cached_property
    def dim_areas(self) -> DataFrame:
        return marts.dim_areas(self.stg_areas)

    @cached_property
    def dim_competitions(self) -> DataFrame:
        return marts.dim_competitions(self.stg_competitions)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return marts.dim_teams(self.stg_teams)

    @cached_property
    def dim_persons(self) -> DataFrame:
        return marts.dim_persons(self.stg_persons)

    @cached_property
    def dim_seasons(self) -> DataFrame:
        return marts.dim_seasons(self.int_competition_seasons)

    @cached_property
    def current_matches(self) -> DataFrame:
        return marts.current_matches(self.stg_matches)

    @cached_property
    def fct_matches(self) -> DataFrame:
        return marts.fct_matches(self.stg_matches)

    @cached_property
    def fct_standings(self) -> DataFrame:
        return marts.fct_standings(self.stg_standings)

    @cached_property
    def fct_top_scorers(self) -> DataFrame:
        return marts.fct_top_scorers(self.stg_top_scorers)

    @cached_property
    def current_events(self) -> DataFrame:
        """The events of ``fct_match_events`` with ids that are unique within a match."""
        return intermediate.int_match_events_ordinal(self.current_matches)

    @cached_property
    def fct_match_events(self) -> DataFrame:
        return intermediate.without_ordinals(self.current_events)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def materialize(self, names: tuple[str, ...], folder: str) -> Models:
        """Write the named models once below ``folder`` (in the shared checkpoint folder) and read
        them from there.

        For consumers that read the same models many times (the quality report runs up to
        seven checks on one model): each is computed once, not once per check, and the
        written copy survives the loss of an executor.
        """
        for name in names:
            df = self.model(name)
            path = f"{folder}/{name}"
            df.write.mode("error").parquet(path)
            self.__dict__[name] = df.sparkSession.read.schema(df.schema).parquet(path)
        return self


STAGING = ("stg_areas", "stg_competitions", "stg_matches", "stg_teams", "stg_persons", "stg_standings",
           "stg_top_scorers")
INTERMEDIATE = ("int_match_events", "int_competition_seasons")
DIMENSIONS = ("dim_areas", "dim_competitions", "dim_teams", "dim_persons", "dim_seasons")
FACTS = ("fct_matches", "fct_standings", "fct_top_scorers", "fct_match_events")
# Models over the largest table that many other models and checks read: worth writing once.
SHARED = ("stg_matches", "current_matches", "fct_matches")
# All models that parse text or choose rows and that a full build reads more than once.
BUILT = (*SHARED, "stg_standings", "stg_top_scorers", "int_match_events", "current_events", "dim_persons")
