-- Shots, goals and xG per team-season by the pitch zone of the shot.
SELECT e.team_id, m.season,
       CASE WHEN e.location_x IS NULL OR e.location_y IS NULL THEN 'Unknown'
            WHEN e.location_x >= 114 AND e.location_y BETWEEN 30 AND 50 THEN 'Six-yard box'
            WHEN e.location_x >= 102 AND e.location_y BETWEEN 18 AND 62 THEN 'Penalty area'
            ELSE 'Outside box' END AS zone,
       count(*) AS shots,
       count(*) FILTER (WHERE e.is_goal) AS goals,
       sum(coalesce(e.shot_xg, 0.0)) AS xg
FROM distinct_events e
JOIN dim_event_type t ON e.event_type_sk = t.event_type_sk
LEFT JOIN match_seasons m ON e.match_id = m.match_id
WHERE t.event_type_name = 'Shot'
GROUP BY ALL
