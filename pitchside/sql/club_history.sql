-- Periods of each player at one club: a stamp belongs to the period numbered by the moves up to it.
WITH seen AS (
    SELECT id AS person_id, _ingested_at AS at, max(CAST(json_extract_string(current_team, '$.id') AS BIGINT)) AS team_id
    FROM raw_persons WHERE id IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT s.*, (SELECT max(p.at) FROM seen p WHERE p.person_id = s.person_id AND p.at < s.at) AS before FROM seen s
),
starts AS (
    SELECT m.person_id, m.team_id, m.at FROM moves m LEFT JOIN seen p ON p.person_id = m.person_id AND p.at = m.before
    WHERE m.before IS NULL OR m.team_id IS DISTINCT FROM p.team_id
)
SELECT s.person_id, CAST((SELECT count(*) FROM starts e WHERE e.person_id = s.person_id AND e.at <= s.at) AS INTEGER) AS period, s.team_id,
       s.at AS valid_from, (SELECT min(n.at) FROM starts n WHERE n.person_id = s.person_id AND n.at > s.at) AS valid_to
FROM starts s
