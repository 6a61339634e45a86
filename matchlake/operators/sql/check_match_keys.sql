-- NULL or repeated match ids and negative home scores among staged matches.
SELECT 'match_id not_null' AS "check", match_id, CAST(NULL AS VARCHAR) AS detail
FROM stg_matches WHERE match_id IS NULL
UNION ALL
SELECT 'match_id unique', match_id, CAST(count(*) AS VARCHAR)
FROM stg_matches WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) > 1
UNION ALL
SELECT 'home_score min 0', match_id, CAST(home_score AS VARCHAR)
FROM stg_matches WHERE home_score < 0
