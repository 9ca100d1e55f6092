-- Competition seasons a default run ingests, with unknown codes reported as skipped.
WITH codes AS (SELECT unnest(['PL', 'ELC', 'BL1', 'PD', 'SA', 'FL1', 'DED', 'PPL', 'BSA', 'CL', 'EC', 'WC']) AS competition_code),
usable AS (
    SELECT * FROM api_responses
    WHERE resource = 'competitions' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.competitions') = 'ARRAY'
),
latest AS (SELECT * FROM usable ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
recs AS (
    SELECT unnest(json_extract(body, '$.competitions[*]')) AS r,
           generate_subscripts(json_extract(body, '$.competitions[*]'), 1) AS i
    FROM latest
),
ids AS (
    SELECT json_extract_string(r, '$.code') AS competition_code,
           CAST(json_extract_string(r, '$.id') AS BIGINT) AS competition_id
    FROM recs WHERE json_extract_string(r, '$.code') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(r, '$.code') ORDER BY i DESC) = 1
),
details AS (
    SELECT * FROM api_responses
    WHERE resource = 'competition' AND competition_code IS NOT NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.seasons') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY competition_code ORDER BY fetched_at DESC, response_id DESC) = 1
),
seasons AS (
    SELECT DISTINCT competition_code, CAST(substr(d, 1, 4) AS BIGINT) AS season_year
    FROM (SELECT competition_code, json_extract_string(s, '$.startDate') AS d
          FROM details, unnest(json_extract(body, '$.seasons[*]')) AS u(s))
    WHERE d IS NOT NULL AND length(d) >= 4 AND CAST(substr(d, 1, 4) AS BIGINT) >= 2022
)
SELECT c.competition_code, i.competition_id, s.season_year, false AS skipped
FROM codes c JOIN ids i ON c.competition_code = i.competition_code AND i.competition_id IS NOT NULL
JOIN seasons s ON s.competition_code = c.competition_code
UNION ALL
SELECT c.competition_code, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), true
FROM codes c LEFT JOIN ids i ON c.competition_code = i.competition_code
WHERE i.competition_id IS NULL
