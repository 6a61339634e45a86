-- Per team and season with at least five matches: means of measures and of per-match ratios.
WITH rows AS (
    SELECT *, CASE WHEN month(match_date) >= 8
                   THEN CAST(year(match_date) AS VARCHAR) || '/' || CAST(year(match_date) + 1 AS VARCHAR)
                   ELSE CAST(year(match_date) - 1 AS VARCHAR) || '/' || CAST(year(match_date) AS VARCHAR) END AS season
    FROM team_match_stats
)
SELECT team_id, team_name, season, count(DISTINCT match_id) AS matches_played,
       avg(possession_pct) AS avg_possession, avg(total_passes) AS avg_passes,
       avg(total_shots) AS avg_shots, avg(total_team_xg) AS avg_xg, avg(total_pressures) AS avg_pressures,
       avg(total_team_xg / nullif(total_shots, 0)) AS avg_shot_quality,
       avg(total_passes / nullif(possession_pct, 0)) AS passing_intensity,
       avg(total_pressures / nullif(possession_pct, 0)) AS pressing_intensity
FROM rows
GROUP BY team_id, team_name, season
HAVING count(DISTINCT match_id) >= 5
