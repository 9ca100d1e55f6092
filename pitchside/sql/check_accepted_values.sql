-- Staged match statuses outside the documented list.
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
)
SELECT status AS value, count(*) AS n_rows FROM stg_matches
WHERE status IS NOT NULL AND status NOT IN ('SCHEDULED', 'LIVE', 'IN_PLAY', 'PAUSED', 'FINISHED', 'POSTPONED',
                                            'SUSPENDED', 'CANCELLED', 'AWARDED', 'TIMED')
GROUP BY ALL
