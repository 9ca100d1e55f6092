"""Scans of the landing table and the raw / mart tables, and the writes that feed them."""
