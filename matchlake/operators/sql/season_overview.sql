-- Per team and season: goals, xG difference, mean possession and goals per shot.
WITH rows AS (
    SELECT *, CASE WHEN month(match_date) >= 8
                   THEN CAST(year(match_date) AS VARCHAR) || '/' || CAST(year(match_date) + 1 AS VARCHAR)
                   ELSE CAST(year(match_date) - 1 AS VARCHAR) || '/' || CAST(year(match_date) AS VARCHAR) END AS season
    FROM team_match_stats
)
SELECT team_id, season, min(team_name) AS team_name, count(DISTINCT match_id) AS matches,
       CAST(sum(total_team_goals) AS BIGINT) AS goals, sum(xg_difference) AS xg_difference,
       avg(possession_pct) AS avg_possession,
       sum(total_team_goals)::double / nullif(sum(total_shots), 0) AS goals_per_shot
FROM rows GROUP BY team_id, season
