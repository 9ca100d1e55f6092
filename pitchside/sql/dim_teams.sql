-- Latest stored state of each team.
WITH stg_teams AS (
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
SELECT * FROM dim_teams
