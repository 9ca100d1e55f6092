-- Scorer fact keyed by hashed scorer id.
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
)
SELECT * FROM fct_top_scorers
