-- Competition seasons with dates taken from their own matches.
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
rows AS (
    SELECT CAST(json_extract_string(competition, '$.id') AS BIGINT) AS competition_id,
           CAST(substr(json_extract_string(season, '$.startDate'), 1, 4) AS BIGINT) AS season_year,
           CAST(json_extract_string(season, '$.startDate') AS DATE) AS s, CAST(json_extract_string(season, '$.endDate') AS DATE) AS e
    FROM raw_matches
),
counts AS (
    SELECT competition_id, season_year, count(*) AS match_count, min(s) AS season_start_date,
           max(e) AS season_end_date
    FROM rows GROUP BY ALL
)
SELECT m.competition_id, c.name AS competition_name, c.code AS competition_code, m.season_year,
       m.season_start_date, m.season_end_date, m.match_count, c.area_id
FROM counts m LEFT JOIN stg_competitions c ON m.competition_id = c.competition_id
