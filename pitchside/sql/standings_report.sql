-- League tables at the latest stored matchday of each competition season.
WITH standings_entries AS (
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
dim_competitions AS (
    SELECT competition_id, name, code, type, area_id, area_name FROM stg_competitions
),
stg_teams AS (
    SELECT id AS team_id, name, short_name, tla,
           CAST(json_extract_string(area, '$.id') AS BIGINT) AS area_id,
           json_extract_string(area, '$.name') AS area_name,
           founded, club_colors, venue, last_updated, _ingested_at
    FROM raw_teams
),
dim_teams AS (
    SELECT team_id, name, short_name, tla, area_id, founded, club_colors, venue FROM stg_teams
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY _ingested_at DESC NULLS LAST,
        team_id DESC NULLS LAST, name DESC NULLS LAST, short_name DESC NULLS LAST, tla DESC NULLS LAST, area_id DESC NULLS LAST, area_name DESC NULLS LAST, founded DESC NULLS LAST, club_colors DESC NULLS LAST, venue DESC NULLS LAST, last_updated DESC NULLS LAST, _ingested_at DESC NULLS LAST) = 1
),
latest AS (
    SELECT competition_id, season_year, max(matchday) AS matchday FROM fct_standings GROUP BY ALL
)
SELECT s.competition_id, c.name AS competition_name, c.code AS competition_code, s.season_year, s.matchday,
       s.type, s.position, s.team_id, t.name AS team_name, s.points, s.played_games, s.won, s.drawn, s.lost,
       s.goals_for, s.goals_against, s.goal_difference
FROM fct_standings s
JOIN latest l ON s.competition_id IS NOT DISTINCT FROM l.competition_id
             AND s.season_year IS NOT DISTINCT FROM l.season_year AND s.matchday = l.matchday
LEFT JOIN dim_competitions c ON s.competition_id = c.competition_id
LEFT JOIN dim_teams t ON s.team_id = t.team_id
