-- Staged events with whole-row repeats removed.
SELECT DISTINCT * FROM stg_events
