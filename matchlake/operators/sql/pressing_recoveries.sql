-- Recoveries of a team for which it has a pressure up to five seconds earlier in the same period.
WITH ev AS (
    SELECT e.match_id, e.team_id, e.period, e.match_seconds, t.event_type_name AS type_name
    FROM distinct_events e LEFT JOIN dim_event_type t ON e.event_type_sk = t.event_type_sk
    WHERE e.match_id IS NOT NULL AND e.team_id IS NOT NULL
), judged AS (
    SELECT r.*, r.type_name = 'Ball Recovery' AND EXISTS (
        SELECT 1 FROM ev p
        WHERE p.type_name = 'Pressure' AND p.match_id = r.match_id AND p.team_id = r.team_id AND p.period = r.period
          AND r.match_seconds - p.match_seconds BETWEEN 0 AND 5
    ) AS pressed
    FROM ev r
)
SELECT match_id, team_id,
       count(*) FILTER (WHERE type_name = 'Pressure') AS pressures,
       count(*) FILTER (WHERE type_name = 'Ball Recovery') AS recoveries,
       count(*) FILTER (WHERE pressed) AS pressing_recoveries
FROM judged GROUP BY match_id, team_id
