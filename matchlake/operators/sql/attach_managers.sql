-- The manager listed first for a team in most of its matches of the season (lowest id on ties).
WITH sides AS (
    SELECT s.match_id, s.season, m.home_team_id AS team_id, m.home_manager_id AS manager_id
    FROM dim_match m JOIN match_seasons s ON m.match_id = s.match_id
    UNION ALL
    SELECT s.match_id, s.season, m.away_team_id, m.away_manager_id
    FROM dim_match m JOIN match_seasons s ON m.match_id = s.match_id
), counts AS (
    SELECT team_id, season, manager_id, count(DISTINCT match_id) AS manager_matches
    FROM sides WHERE manager_id IS NOT NULL GROUP BY team_id, season, manager_id
), top AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id, season
                                     ORDER BY manager_matches DESC, manager_id ASC) AS rn
        FROM counts
    ) WHERE rn = 1
)
SELECT f.team_id, f.season, t.manager_id, t.manager_matches, d.manager_name
FROM team_season_features f
LEFT JOIN top t ON f.team_id = t.team_id AND f.season = t.season
LEFT JOIN dim_manager d ON t.manager_id = d.manager_id
