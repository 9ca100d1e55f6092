-- Squad entries of every landed team record.
WITH usable AS (
    SELECT * FROM api_responses
    WHERE resource = 'teams' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.teams') = 'ARRAY'
),
teams AS (
    SELECT response_id, unnest(json_extract(body, '$.teams[*]')) AS t,
           generate_subscripts(json_extract(body, '$.teams[*]'), 1) - 1 AS ordinal
    FROM usable
),
members AS (
    SELECT response_id, ordinal, CAST(json_extract_string(t, '$.id') AS BIGINT) AS team_id,
           unnest(json_extract(t, '$.squad[*]')) AS m,
           generate_subscripts(json_extract(t, '$.squad[*]'), 1) - 1 AS squad_index
    FROM teams
)
SELECT response_id, CAST(ordinal AS INTEGER) AS ordinal, CAST(squad_index AS INTEGER) AS squad_index, team_id,
       CAST(json_extract_string(m, '$.id') AS BIGINT) AS person_id, json_extract_string(m, '$.name') AS name,
       json_extract_string(m, '$.position') AS position
FROM members
