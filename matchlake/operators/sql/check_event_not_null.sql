-- Staged events without an event id or a match id.
SELECT event_id, match_id,
       CASE WHEN event_id IS NULL AND match_id IS NULL THEN 'both'
            WHEN event_id IS NULL THEN 'event_id' ELSE 'match_id' END AS missing
FROM stg_events WHERE event_id IS NULL OR match_id IS NULL
