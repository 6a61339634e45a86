-- How often each passer-to-recipient connection occurs across a team's season.
SELECT n.team_id, s.season, n.passer_player_id, n.recipient_player_id,
       CAST(sum(n.pass_count) AS BIGINT) AS passes, count(DISTINCT n.match_id) AS matches
FROM passing_network n LEFT JOIN match_seasons s ON n.match_id = s.match_id
GROUP BY n.team_id, s.season, n.passer_player_id, n.recipient_player_id
