-- Mean start position of each player's passes (failed ones included) per match and team.
SELECT e.match_id, e.team_id, e.player_id, avg(e.location_x) AS avg_x, avg(e.location_y) AS avg_y
FROM distinct_events e JOIN dim_event_type t ON e.event_type_sk = t.event_type_sk
WHERE t.event_type_name = 'Pass'
GROUP BY e.match_id, e.team_id, e.player_id
