-- Season stats with network features attached; missing network features are 0.
SELECT s.*,
       coalesce(n.unique_passers, 0) AS unique_passers,
       coalesce(n.avg_connection_strength, 0.0) AS avg_connection_strength,
       coalesce(n.team_width, 0.0) AS team_width,
       coalesce(n.team_depth, 0.0) AS team_depth
FROM team_season_stats s
LEFT JOIN network_features n ON s.team_id = n.team_id AND s.season = n.season
ORDER BY s.season DESC NULLS LAST, s.team_name ASC NULLS FIRST
