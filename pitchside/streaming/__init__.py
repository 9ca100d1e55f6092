"""Structured Streaming form of the ingest over the landing folder."""
