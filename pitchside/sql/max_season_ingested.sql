-- Latest stored season per competition of raw standings.
SELECT competition_id, max(season_year) AS max_season_year FROM raw_standings GROUP BY ALL
