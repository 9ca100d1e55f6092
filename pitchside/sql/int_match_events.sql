-- Goals, bookings and substitutions of every stored match row.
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
events AS (
    SELECT md5(concat_ws('-', coalesce(CAST(match_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(event_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(minute AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(person_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS event_id,
           match_id, event_type, minute, person_id, team_id, detail, additional_person_id
    FROM (
        SELECT m.match_id, 'GOAL' AS event_type, CAST(json_extract_string(e, '$.minute') AS BIGINT) AS minute,
               CAST(json_extract_string(e, '$.scorer.id') AS BIGINT) AS person_id, CAST(json_extract_string(e, '$.team.id') AS BIGINT) AS team_id,
               json_extract_string(e, '$.type') AS detail, CAST(json_extract_string(e, '$.assist.id') AS BIGINT) AS additional_person_id
        FROM stg_matches m, unnest(json_extract(m.goals, '$[*]')) AS u(e)
        UNION ALL
        SELECT m.match_id, 'BOOKING', CAST(json_extract_string(e, '$.minute') AS BIGINT), CAST(json_extract_string(e, '$.player.id') AS BIGINT), CAST(json_extract_string(e, '$.team.id') AS BIGINT),
               json_extract_string(e, '$.card'), CAST(NULL AS BIGINT)
        FROM stg_matches m, unnest(json_extract(m.bookings, '$[*]')) AS u(e)
        UNION ALL
        SELECT m.match_id, 'SUBSTITUTION', CAST(json_extract_string(e, '$.minute') AS BIGINT), CAST(json_extract_string(e, '$.playerIn.id') AS BIGINT), CAST(json_extract_string(e, '$.team.id') AS BIGINT),
               'Substitution', CAST(json_extract_string(e, '$.playerOut.id') AS BIGINT)
        FROM stg_matches m, unnest(json_extract(m.substitutions, '$[*]')) AS u(e)
    ) x
)
SELECT * FROM events
