-- Per match, team and non-NULL player: pass, shot, goal, xG, dribble and counterpress counts.
WITH ev AS (
    SELECT e.*, t.event_type_name AS type_name
    FROM distinct_events e LEFT JOIN dim_event_type t ON e.event_type_sk = t.event_type_sk
    WHERE e.player_id IS NOT NULL
), agg AS (
    SELECT match_id, team_id, player_id,
           count(*) FILTER (WHERE type_name = 'Pass') AS passes_attempted,
           count(*) FILTER (WHERE type_name = 'Pass' AND is_pass_successful) AS passes_completed,
           count(*) FILTER (WHERE is_pass_successful AND end_location_x - location_x > 10) AS progressive_passes,
           count(*) FILTER (WHERE type_name = 'Shot') AS total_shots,
           count(*) FILTER (WHERE is_goal) AS total_goals,
           sum(coalesce(shot_xg, 0.0)) AS total_xg,
           count(*) FILTER (WHERE type_name = 'Dribble') AS dribbles_attempted,
           count(*) FILTER (WHERE is_dribble_complete) AS dribbles_completed,
           count(*) FILTER (WHERE counterpress) AS counterpressures
    FROM ev GROUP BY match_id, team_id, player_id
)
SELECT a.match_id, a.team_id, a.player_id, m.match_date, p.player_name, t.team_name,
       a.passes_attempted, a.passes_completed, a.progressive_passes, a.total_shots, a.total_goals,
       a.total_xg, a.dribbles_attempted, a.dribbles_completed, a.counterpressures
FROM agg a
LEFT JOIN dim_match m ON a.match_id = m.match_id
LEFT JOIN dim_player p ON a.player_id = p.player_id
LEFT JOIN dim_team t ON a.team_id = t.team_id
