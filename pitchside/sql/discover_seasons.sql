-- Season start years from 2022 on offered by each competition's latest detail.
WITH usable AS (
    SELECT * FROM api_responses
    WHERE resource = 'competition' AND competition_code IS NOT NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.seasons') = 'ARRAY'
),
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY competition_code ORDER BY fetched_at DESC, response_id DESC) = 1
),
starts AS (
    SELECT competition_code, json_extract_string(s, '$.startDate') AS d
    FROM latest, unnest(json_extract(body, '$.seasons[*]')) AS u(s)
)
SELECT DISTINCT competition_code, CAST(substr(d, 1, 4) AS BIGINT) AS season_year
FROM starts
WHERE d IS NOT NULL AND length(d) >= 4 AND CAST(substr(d, 1, 4) AS BIGINT) >= 2022
