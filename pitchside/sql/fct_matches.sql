-- Latest stored state of every match.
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
current_matches AS (
    SELECT * FROM stg_matches
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY _ingested_at DESC NULLS LAST,
        match_id DESC NULLS LAST, competition_id DESC NULLS LAST, competition_code DESC NULLS LAST, season_start_date DESC NULLS LAST, season_year DESC NULLS LAST, matchday DESC NULLS LAST, stage DESC NULLS LAST, status DESC NULLS LAST, utc_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, home_score_full DESC NULLS LAST, away_score_full DESC NULLS LAST, home_score_half DESC NULLS LAST, away_score_half DESC NULLS LAST, winner DESC NULLS LAST, goals DESC NULLS LAST, bookings DESC NULLS LAST, substitutions DESC NULLS LAST, referees DESC NULLS LAST, _ingested_at DESC NULLS LAST) = 1
),
fct_matches AS (
    SELECT match_id, competition_id, season_year, matchday, stage, status, utc_date, home_team_id, away_team_id, home_score_full, away_score_full, home_score_half, away_score_half, winner FROM current_matches
)
SELECT * FROM fct_matches
