-- One row per first-listed position id with its smallest name and its role group.
SELECT position_id, min(position_name) AS position_name,
       CASE WHEN position_id = 1 THEN 'Goalkeeper'
            WHEN position_id BETWEEN 2 AND 8 THEN 'Defender'
            WHEN position_id BETWEEN 9 AND 16 OR position_id BETWEEN 18 AND 20 THEN 'Midfielder'
            WHEN position_id = 17 OR position_id BETWEEN 21 AND 25 THEN 'Forward'
            ELSE 'Unknown' END AS position_group
FROM fact_lineups
WHERE position_id IS NOT NULL
GROUP BY position_id
