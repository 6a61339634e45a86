-- Staged events whose shot xG lies outside 0 to 1.
SELECT event_id, match_id, shot_xg FROM stg_events WHERE shot_xg < 0 OR shot_xg > 1
