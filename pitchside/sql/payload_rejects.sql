-- Landed responses that yield no usable records, with a reason.
WITH r AS (
    SELECT *,
           CASE resource WHEN 'areas' THEN 'areas' WHEN 'competitions' THEN 'competitions'
                         WHEN 'matches' THEN 'matches' WHEN 'teams' THEN 'teams'
                         WHEN 'standings' THEN 'standings' WHEN 'top_scorers' THEN 'scorers' END AS array_key
    FROM api_responses
)
SELECT response_id, resource, competition_code, season_year, fetched_at,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
            ELSE 'missing_key' END AS reason
FROM r
WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
   OR (resource = 'persons' AND coalesce(json_type(body, '$.id'), 'NULL') = 'NULL')
   OR (resource = 'competition' AND coalesce(json_type(body, '$.seasons'), 'NULL') <> 'ARRAY')
   OR (resource NOT IN ('persons', 'competition') AND coalesce(json_type(body, '$.' || array_key), 'NULL') <> 'ARRAY')
