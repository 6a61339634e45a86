-- Staged events whose match id has no staged match.
SELECT e.event_id, e.match_id
FROM stg_events e
WHERE e.match_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_matches m WHERE m.match_id = e.match_id)
