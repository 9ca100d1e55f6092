-- Typed view of raw teams.
WITH stg_teams AS (
    SELECT id AS team_id, name, short_name, tla,
           CAST(json_extract_string(area, '$.id') AS BIGINT) AS area_id,
           json_extract_string(area, '$.name') AS area_name,
           founded, club_colors, venue, last_updated, _ingested_at
    FROM raw_teams
)
SELECT * FROM stg_teams
