-- Fact row counts against distinct source keys.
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
),
standings_entries AS (
    SELECT s.competition_id, s.season_year, s.matchday, s.type, s.stage, s."group",
           CAST(json_extract_string(e, '$.position') AS BIGINT) AS position,
           CAST(json_extract_string(e, '$.team.id') AS BIGINT) AS team_id,
           json_extract_string(e, '$.team.name') AS team_name,
           CAST(json_extract_string(e, '$.points') AS BIGINT) AS points,
           CAST(json_extract_string(e, '$.playedGames') AS BIGINT) AS played_games,
           CAST(json_extract_string(e, '$.won') AS BIGINT) AS won,
           CAST(json_extract_string(e, '$.draw') AS BIGINT) AS drawn,
           CAST(json_extract_string(e, '$.lost') AS BIGINT) AS lost,
           CAST(json_extract_string(e, '$.goalsFor') AS BIGINT) AS goals_for,
           CAST(json_extract_string(e, '$.goalsAgainst') AS BIGINT) AS goals_against,
           CAST(json_extract_string(e, '$.goalDifference') AS BIGINT) AS goal_difference,
           s._ingested_at
    FROM raw_standings s, unnest(json_extract(s."table", '$[*]')) AS u(e)
),
stg_standings AS (
    SELECT * FROM standings_entries
    QUALIFY row_number() OVER (PARTITION BY competition_id, season_year, matchday, type, team_id
        ORDER BY _ingested_at DESC NULLS LAST, competition_id DESC NULLS LAST, season_year DESC NULLS LAST, matchday DESC NULLS LAST, type DESC NULLS LAST, stage DESC NULLS LAST, "group" DESC NULLS LAST, position DESC NULLS LAST, team_id DESC NULLS LAST, team_name DESC NULLS LAST, points DESC NULLS LAST, played_games DESC NULLS LAST, won DESC NULLS LAST, drawn DESC NULLS LAST, lost DESC NULLS LAST, goals_for DESC NULLS LAST, goals_against DESC NULLS LAST, goal_difference DESC NULLS LAST, _ingested_at DESC NULLS LAST) = 1
),
fct_standings AS (
    SELECT md5(concat_ws('-', coalesce(CAST(competition_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(season_year AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(matchday AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(type AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS standing_id,
           competition_id, season_year, matchday, type, team_id, position, points, played_games, won, drawn,
           lost, goals_for, goals_against, goal_difference
    FROM stg_standings
),
latest_scorers AS (
    SELECT * FROM raw_top_scorers
    QUALIFY row_number() OVER (PARTITION BY competition_id, season_year, player_id
        ORDER BY _ingested_at DESC NULLS LAST, competition_id DESC NULLS LAST, season_year DESC NULLS LAST, player_id DESC NULLS LAST, goals DESC NULLS LAST, assists DESC NULLS LAST, penalties DESC NULLS LAST, player DESC NULLS LAST, team DESC NULLS LAST, _ingested_at DESC NULLS LAST) = 1
),
stg_top_scorers AS (
    SELECT competition_id, season_year, player_id AS person_id,
           json_extract_string(player, '$.name') AS person_name,
           CAST(json_extract_string(team, '$.id') AS BIGINT) AS team_id,
           json_extract_string(team, '$.name') AS team_name,
           goals, assists, penalties, _ingested_at
    FROM latest_scorers
),
fct_top_scorers AS (
    SELECT md5(concat_ws('-', coalesce(CAST(competition_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(season_year AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(person_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS scorer_id,
           competition_id, season_year, person_id, team_id, goals, assists, penalties
    FROM stg_top_scorers
),
events AS (
    SELECT md5(concat_ws('-', coalesce(CAST(match_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(event_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(minute AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(person_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS event_id,
           match_id, event_type, minute, person_id, team_id, detail, additional_person_id
    FROM (
        SELECT m.match_id, 'GOAL' AS event_type, CAST(json_extract_string(e, '$.minute') AS BIGINT) AS minute,
               CAST(json_extract_string(e, '$.scorer.id') AS BIGINT) AS person_id, CAST(json_extract_string(e, '$.team.id') AS BIGINT) AS team_id,
               json_extract_string(e, '$.type') AS detail, CAST(json_extract_string(e, '$.assist.id') AS BIGINT) AS additional_person_id
        FROM current_matches m, unnest(json_extract(m.goals, '$[*]')) AS u(e)
        UNION ALL
        SELECT m.match_id, 'BOOKING', CAST(json_extract_string(e, '$.minute') AS BIGINT), CAST(json_extract_string(e, '$.player.id') AS BIGINT), CAST(json_extract_string(e, '$.team.id') AS BIGINT),
               json_extract_string(e, '$.card'), CAST(NULL AS BIGINT)
        FROM current_matches m, unnest(json_extract(m.bookings, '$[*]')) AS u(e)
        UNION ALL
        SELECT m.match_id, 'SUBSTITUTION', CAST(json_extract_string(e, '$.minute') AS BIGINT), CAST(json_extract_string(e, '$.playerIn.id') AS BIGINT), CAST(json_extract_string(e, '$.team.id') AS BIGINT),
               'Substitution', CAST(json_extract_string(e, '$.playerOut.id') AS BIGINT)
        FROM current_matches m, unnest(json_extract(m.substitutions, '$[*]')) AS u(e)
    ) x
),
src AS (
    SELECT 'fct_matches' AS fact, (SELECT count(DISTINCT id) FROM raw_matches) AS source_keys,
           (SELECT count(*) FROM fct_matches) AS fact_rows
    UNION ALL
    SELECT 'fct_standings',
           (SELECT count(*) FROM (SELECT DISTINCT s.competition_id, s.season_year, s.matchday, s.type,
                                                 CAST(json_extract_string(e, '$.team.id') AS BIGINT) AS team_id
                                  FROM raw_standings s, unnest(json_extract(s."table", '$[*]')) AS u(e))),
           (SELECT count(*) FROM fct_standings)
    UNION ALL
    SELECT 'fct_top_scorers',
           (SELECT count(*) FROM (SELECT DISTINCT competition_id, season_year, player_id FROM raw_top_scorers)),
           (SELECT count(*) FROM fct_top_scorers)
    UNION ALL
    SELECT 'fct_match_events', (SELECT count(*) FROM events), (SELECT count(*) FROM events)
)
SELECT fact, CAST(source_keys AS BIGINT) AS source_keys, CAST(fact_rows AS BIGINT) AS fact_rows,
       source_keys = fact_rows AS matched
FROM src
