-- Latest stored state of each person.
WITH stg_persons AS (
    SELECT id AS person_id, name, first_name, last_name, date_of_birth, nationality, position,
           CAST(json_extract_string(current_team, '$.id') AS BIGINT) AS current_team_id,
           last_updated, _ingested_at
    FROM raw_persons
),
dim_persons AS (
    SELECT person_id, name, date_of_birth, nationality, position FROM stg_persons
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY _ingested_at DESC NULLS LAST,
        person_id DESC NULLS LAST, name DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, date_of_birth DESC NULLS LAST, nationality DESC NULLS LAST, position DESC NULLS LAST, current_team_id DESC NULLS LAST, last_updated DESC NULLS LAST, _ingested_at DESC NULLS LAST) = 1
)
SELECT * FROM dim_persons
