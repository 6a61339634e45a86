-- Per match, team and fifteen-minute phase: events, passes, shots, xG and counterpresses.
SELECT e.match_id, e.team_id, CAST(least(e.minute // 15, 6) AS INTEGER) AS phase,
       count(*) AS events,
       count(*) FILTER (WHERE t.event_type_name = 'Pass') AS passes,
       count(*) FILTER (WHERE t.event_type_name = 'Pass' AND e.is_pass_successful) AS completed_passes,
       count(*) FILTER (WHERE t.event_type_name = 'Shot') AS shots,
       sum(coalesce(e.shot_xg, 0.0)) AS xg,
       count(*) FILTER (WHERE e.counterpress) AS counterpresses
FROM distinct_events e LEFT JOIN dim_event_type t ON e.event_type_sk = t.event_type_sk
WHERE e.period <> 5
GROUP BY e.match_id, e.team_id, least(e.minute // 15, 6)
