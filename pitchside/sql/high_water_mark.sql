-- Greatest ingest stamp of raw matches.
SELECT max(_ingested_at) AS high_water_mark FROM raw_matches
