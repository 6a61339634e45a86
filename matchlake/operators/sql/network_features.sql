-- Per team and season, the passing network's passers, edge strength and positional spread.
SELECT n.team_id, s.season,
       count(DISTINCT n.passer_player_id) AS unique_passers,
       avg(n.pass_count) AS avg_connection_strength,
       stddev_samp(n.passer_x) AS team_width,
       stddev_samp(n.passer_y) AS team_depth
FROM passing_network n LEFT JOIN match_seasons s ON n.match_id = s.match_id
GROUP BY n.team_id, s.season
