-- Distinct squad person ids, neither NULL nor 0, not held by raw persons.
WITH usable_teams AS (
    SELECT * FROM api_responses
    WHERE resource = 'teams' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.teams') = 'ARRAY'
),
teams AS (
    SELECT unnest(json_extract(body, '$.teams[*]')) AS t FROM usable_teams
),
squad AS (
    SELECT CAST(json_extract_string(m, '$.id') AS BIGINT) AS person_id
    FROM teams, unnest(json_extract(t, '$.squad[*]')) AS u(m)
)
SELECT DISTINCT person_id FROM squad
WHERE person_id IS NOT NULL AND person_id <> 0
  AND person_id NOT IN (SELECT id FROM raw_persons WHERE id IS NOT NULL)
