-- Distinct area rows.
WITH stg_areas AS (
    SELECT id AS area_id, name, code,
           CAST(json_extract_string(parent_area, '$.id') AS BIGINT) AS parent_area_id,
           json_extract_string(parent_area, '$.name') AS parent_area_name,
           _ingested_at
    FROM raw_areas
)
SELECT DISTINCT area_id, name, code, parent_area_id FROM stg_areas
