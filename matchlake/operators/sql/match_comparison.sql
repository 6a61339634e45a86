-- Per match and side, completed passes and counterpresses beside the opponent's.
SELECT a.match_id, a.team_id, a.opponent_team_id,
       a.total_passes AS passes, b.total_passes AS opponent_passes,
       a.total_pressures AS pressures, b.total_pressures AS opponent_pressures
FROM team_match_stats a
LEFT JOIN team_match_stats b ON a.match_id = b.match_id AND a.opponent_team_id = b.team_id
