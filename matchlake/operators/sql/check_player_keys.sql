-- NULL or repeated player ids among staged players.
SELECT 'player_id not_null' AS "check", player_id, CAST(1 AS BIGINT) AS occurrences
FROM dim_player WHERE player_id IS NULL
UNION ALL
SELECT 'player_id unique', player_id, count(*)
FROM dim_player WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1
