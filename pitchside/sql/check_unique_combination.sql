-- Competition seasons occurring more than once in the per-season counts.
WITH stg_matches AS (
    SELECT id AS match_id,
           CAST(json_extract_string(competition, '$.id') AS BIGINT) AS competition_id,
           json_extract_string(competition, '$.code') AS competition_code,
           CAST(json_extract_string(season, '$.startDate') AS DATE) AS season_start_date,
           CAST(substr(json_extract_string(season, '$.startDate'), 1, 4) AS BIGINT) AS season_year,
           matchday, stage, status, utc_date,
           CAST(json_extract_string(home_team, '$.id') AS BIGINT) AS home_team_id,
           json_extract_string(home_team, '$.name') AS home_team_name,
           CAST(json_extract_string(away_team, '$.id') AS BIGINT) AS away_team_id,
           json_extract_string(away_team, '$.name') AS away_team_name,
           CAST(json_extract_string(score, '$.fullTime.home') AS BIGINT) AS home_score_full,
           CAST(json_extract_string(score, '$.fullTime.away') AS BIGINT) AS away_score_full,
           CAST(json_extract_string(score, '$.halfTime.home') AS BIGINT) AS home_score_half,
           CAST(json_extract_string(score, '$.halfTime.away') AS BIGINT) AS away_score_half,
           json_extract_string(score, '$.winner') AS winner,
           goals, bookings, substitutions, referees, _ingested_at
    FROM raw_matches
),
stg_competitions AS (
    SELECT id AS competition_id, name, code, type,
           CAST(json_extract_string(area, '$.id') AS BIGINT) AS area_id,
           json_extract_string(area, '$.name') AS area_name,
           CAST(json_extract_string(current_season, '$.id') AS BIGINT) AS current_season_id,
           CAST(json_extract_string(current_season, '$.startDate') AS DATE) AS current_season_start_date,
           CAST(json_extract_string(current_season, '$.endDate') AS DATE) AS current_season_end_date,
           last_updated, _ingested_at
    FROM raw_competitions
),
match_counts AS (
    SELECT competition_id, season_year, count(*) AS match_count FROM stg_matches GROUP BY ALL
),
int_competition_seasons AS (
    SELECT m.competition_id, c.name AS competition_name, c.code AS competition_code, m.season_year,
           c.current_season_start_date AS season_start_date, c.current_season_end_date AS season_end_date,
           m.match_count, c.area_id
    FROM match_counts m LEFT JOIN stg_competitions c ON m.competition_id = c.competition_id
)
SELECT competition_id, season_year, count(*) AS n_rows FROM int_competition_seasons GROUP BY ALL
HAVING count(*) > 1
