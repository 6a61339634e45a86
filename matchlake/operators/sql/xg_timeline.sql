-- Running xG per match and team by period and minute of its shots (periods 1-4).
WITH per_minute AS (
    SELECT e.match_id, e.team_id, e.period, e.minute,
           count(*) AS shots, sum(coalesce(e.shot_xg, 0.0)) AS xg
    FROM distinct_events e JOIN dim_event_type t ON e.event_type_sk = t.event_type_sk
    WHERE t.event_type_name = 'Shot' AND e.period BETWEEN 1 AND 4
    GROUP BY e.match_id, e.team_id, e.period, e.minute
)
SELECT *, sum(xg) OVER (PARTITION BY match_id, team_id ORDER BY period, minute
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_xg
FROM per_minute
