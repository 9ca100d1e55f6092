"""Ingest jobs, models, reports, checks and the ordered runs built from the operators."""
