"""Pitchside: a PySpark engine that turns landed football API responses into a tested star schema.

Layers, each a function from DataFrames to DataFrames with I/O at the edges:

* ``sources``   -- scan the landing table, read and write raw and mart tables.
* ``functions`` -- column expressions: JSON extraction, surrogate keys, season keys.
* ``operators`` -- generic relational building blocks (latest row per key, keyed upsert,
  high-water mark, null-safe anti joins, data-quality checks, ranking).
* ``plans``     -- the ingest jobs, the staging / intermediate / mart models, reports,
  quality report and the ordered runs (backfill, daily increment).
* ``streaming`` -- Structured Streaming form of the ingest.
* ``jobs``      -- one entry point per published query, reading a warehouse folder.
"""

__version__ = "0.1.0"
