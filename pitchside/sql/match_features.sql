-- Form, rest and earlier meetings of both teams before every dated match.
WITH stg_matches AS (
    SELECT id AS match_id,
           CAST(json_extract_string(competition, '$.id') AS BIGINT) AS competition_id,
           json_extract_string(competition, '$.code') AS competition_code,
           CAST(json_extract_string(season, '$.startDate') AS DATE) AS season_start_date,
           CAST(substr(json_extract_string(season, '$.startDate'), 1, 4) AS BIGINT) AS season_year,
           matchday, stage, status, utc_date,
           CAST(json_extract_string(home_team, '$.id') AS BIGINT) AS home_team_id,
           json_extract_string(home_team, '$.name') AS home_team_name,
           CAST(json_extract_string(away_team, '$.id') AS BIGINT) AS away_team_id,
           json_extract_string(away_team, '$.name') AS away_team_name,
           CAST(json_extract_string(score, '$.fullTime.home') AS BIGINT) AS home_score_full,
           CAST(json_extract_string(score, '$.fullTime.away') AS BIGINT) AS away_score_full,
           CAST(json_extract_string(score, '$.halfTime.home') AS BIGINT) AS home_score_half,
           CAST(json_extract_string(score, '$.halfTime.away') AS BIGINT) AS away_score_half,
           json_extract_string(score, '$.winner') AS winner,
           goals, bookings, substitutions, referees, _ingested_at
    FROM raw_matches
),
current_matches AS (
    SELECT * FROM stg_matches
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY _ingested_at DESC NULLS LAST,
        match_id DESC NULLS LAST, competition_id DESC NULLS LAST, competition_code DESC NULLS LAST, season_start_date DESC NULLS LAST, season_year DESC NULLS LAST, matchday DESC NULLS LAST, stage DESC NULLS LAST, status DESC NULLS LAST, utc_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, home_score_full DESC NULLS LAST, away_score_full DESC NULLS LAST, home_score_half DESC NULLS LAST, away_score_half DESC NULLS LAST, winner DESC NULLS LAST, goals DESC NULLS LAST, bookings DESC NULLS LAST, substitutions DESC NULLS LAST, referees DESC NULLS LAST, _ingested_at DESC NULLS LAST) = 1
),
fct_matches AS (
    SELECT match_id, competition_id, season_year, matchday, stage, status, utc_date, home_team_id, away_team_id, home_score_full, away_score_full, home_score_half, away_score_half, winner FROM current_matches
),
fixtures AS (
    SELECT match_id, utc_date, home_team_id AS home, away_team_id AS away, home_score_full AS hs, away_score_full AS aws,
           coalesce(status = 'FINISHED' AND hs IS NOT NULL AND aws IS NOT NULL, false) AS played
    FROM fct_matches WHERE utc_date IS NOT NULL AND home_team_id <> away_team_id
),
results AS (
    SELECT match_id, utc_date, home AS team, away AS other, hs AS gf, aws AS ga FROM fixtures WHERE played
    UNION ALL
    SELECT match_id, utc_date, away, home, aws, hs FROM fixtures WHERE played
),
past AS (
    SELECT f.match_id, f.utc_date AS kick_off, r.team, r.gf, r.ga, r.utc_date,
           row_number() OVER (PARTITION BY f.match_id, r.team ORDER BY r.utc_date DESC, r.match_id DESC) AS ago
    FROM fixtures f JOIN results r ON r.team IN (f.home, f.away) AND r.utc_date < f.utc_date
),
form AS (
    SELECT match_id, team, count(*) AS played,
           CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) FILTER (WHERE ago <= 5) AS BIGINT) AS points5,
           CAST(sum(gf) FILTER (WHERE ago <= 5) AS BIGINT) AS scored5, CAST(sum(ga) FILTER (WHERE ago <= 5) AS BIGINT) AS conceded5,
           date_sub('hour', max(utc_date), any_value(kick_off)) AS rest_hours
    FROM past GROUP BY ALL
),
meetings AS (
    SELECT f.match_id, count(*) AS meetings, count(*) FILTER (WHERE r.gf > r.ga) AS home_team_wins
    FROM fixtures f JOIN results r ON r.team = f.home AND r.other = f.away AND r.utc_date < f.utc_date GROUP BY ALL
)
SELECT f.match_id, coalesce(h.played, 0) AS home_played, coalesce(h.points5, 0) AS home_points5, coalesce(h.scored5, 0) AS home_scored5,
       coalesce(h.conceded5, 0) AS home_conceded5, h.rest_hours AS home_rest_hours,
       coalesce(a.played, 0) AS away_played, coalesce(a.points5, 0) AS away_points5, coalesce(a.scored5, 0) AS away_scored5,
       coalesce(a.conceded5, 0) AS away_conceded5, a.rest_hours AS away_rest_hours,
       coalesce(m.meetings, 0) AS meetings, coalesce(m.home_team_wins, 0) AS home_team_wins,
       CASE WHEN NOT f.played THEN NULL WHEN hs > aws THEN 'HOME' WHEN hs < aws THEN 'AWAY' ELSE 'DRAW' END AS outcome
FROM fixtures f LEFT JOIN form h ON h.match_id = f.match_id AND h.team = f.home
LEFT JOIN form a ON a.match_id = f.match_id AND a.team = f.away LEFT JOIN meetings m ON m.match_id = f.match_id
