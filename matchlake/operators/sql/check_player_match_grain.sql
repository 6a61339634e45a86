-- Repeated (match, player) pairs, NULL match ids and negative goals in player match rows.
SELECT 'match_id player_id unique' AS "check", match_id, player_id, count(*) AS occurrences
FROM player_match_stats GROUP BY match_id, player_id HAVING count(*) > 1
UNION ALL
SELECT 'match_id not_null', match_id, player_id, CAST(1 AS BIGINT)
FROM player_match_stats WHERE match_id IS NULL
UNION ALL
SELECT 'total_goals min 0', match_id, player_id, CAST(1 AS BIGINT)
FROM player_match_stats WHERE total_goals < 0
