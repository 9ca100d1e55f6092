"""Column expressions shared by the models and ingest jobs."""

from pitchside.functions.json import json_text, parse_text, variant_field, variant_json
from pitchside.functions.keys import season_key, season_year_of, surrogate_key

__all__ = ["json_text", "parse_text", "variant_field", "variant_json", "season_key",
           "season_year_of", "surrogate_key"]
