-- Staged events: the columns the marts read, clock seconds and three never-NULL flags.
SELECT event_id, match_id, team_id, player_id, event_type_sk, period, minute, second,
       minute * 60 + second AS match_seconds, "timestamp", location_x, location_y,
       end_location_x, end_location_y, shot_xg, pass_length, pass_outcome, pass_recipient_id,
       possession_team_id, duration,
       pass_outcome IS NULL AS is_pass_successful,
       shot_outcome,
       coalesce(shot_outcome = 'Goal', false) AS is_goal,
       dribble_outcome,
       coalesce(dribble_outcome = 'Complete', false) AS is_dribble_complete,
       under_pressure, counterpress, play_pattern_id
FROM fact_events
