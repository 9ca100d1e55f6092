-- Typed view of raw persons.
WITH stg_persons AS (
    SELECT id AS person_id, name, first_name, last_name, date_of_birth, nationality, position,
           CAST(json_extract_string(current_team, '$.id') AS BIGINT) AS current_team_id,
           last_updated, _ingested_at
    FROM raw_persons
)
SELECT * FROM stg_persons
