-- Each team's possession per match in date order with its season-to-date mean.
WITH rows AS (
    SELECT *, CASE WHEN month(match_date) >= 8
                   THEN CAST(year(match_date) AS VARCHAR) || '/' || CAST(year(match_date) + 1 AS VARCHAR)
                   ELSE CAST(year(match_date) - 1 AS VARCHAR) || '/' || CAST(year(match_date) AS VARCHAR) END AS season
    FROM team_match_stats
)
SELECT team_id, season, match_id, match_date, possession_pct,
       avg(possession_pct) OVER (PARTITION BY team_id, season ORDER BY match_date, match_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS season_avg_possession,
       CAST(row_number() OVER (PARTITION BY team_id, season ORDER BY match_date, match_id) AS INTEGER) AS match_number
FROM rows
