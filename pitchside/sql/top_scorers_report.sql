-- Scorers ranked by goals per competition season.
WITH latest_scorers AS (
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
stg_persons AS (
    SELECT id AS person_id, name, first_name, last_name, date_of_birth, nationality, position,
           CAST(json_extract_string(current_team, '$.id') AS BIGINT) AS current_team_id,
           last_updated, _ingested_at
    FROM raw_persons
),
dim_persons AS (
    SELECT person_id, name, date_of_birth, nationality, position FROM stg_persons
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY _ingested_at DESC NULLS LAST,
        person_id DESC NULLS LAST, name DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, date_of_birth DESC NULLS LAST, nationality DESC NULLS LAST, position DESC NULLS LAST, current_team_id DESC NULLS LAST, last_updated DESC NULLS LAST, _ingested_at DESC NULLS LAST) = 1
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
)
SELECT s.competition_id, s.season_year,
       CAST(rank() OVER (PARTITION BY s.competition_id, s.season_year ORDER BY s.goals DESC NULLS LAST) AS INTEGER)
           AS rank,
       s.person_id, p.name AS person_name, s.team_id, t.name AS team_name, s.goals, s.assists, s.penalties
FROM fct_top_scorers s
LEFT JOIN dim_persons p ON s.person_id = p.person_id
LEFT JOIN dim_teams t ON s.team_id = t.team_id
