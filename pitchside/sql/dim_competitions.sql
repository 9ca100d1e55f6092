-- Competition dimension.
WITH stg_competitions AS (
    SELECT id AS competition_id, name, code, type,
           CAST(json_extract_string(area, '$.id') AS BIGINT) AS area_id,
           json_extract_string(area, '$.name') AS area_name,
           CAST(json_extract_string(current_season, '$.id') AS BIGINT) AS current_season_id,
           CAST(json_extract_string(current_season, '$.startDate') AS DATE) AS current_season_start_date,
           CAST(json_extract_string(current_season, '$.endDate') AS DATE) AS current_season_end_date,
           last_updated, _ingested_at
    FROM raw_competitions
),
dim_competitions AS (
    SELECT competition_id, name, code, type, area_id, area_name FROM stg_competitions
)
SELECT * FROM dim_competitions
