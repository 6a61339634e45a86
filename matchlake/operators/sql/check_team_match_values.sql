-- Unknown results and possession outside 0 to 100 in team match rows.
SELECT 'match_result accepted' AS "check", match_id, team_id, match_result AS value
FROM team_match_stats WHERE match_result NOT IN ('Win', 'Loss', 'Draw')
UNION ALL
SELECT 'possession_pct range', match_id, team_id, CAST(possession_pct AS VARCHAR)
FROM team_match_stats WHERE possession_pct < 0 OR possession_pct > 100
