-- Event ids occurring in more than one staged row.
SELECT event_id, count(*) AS occurrences
FROM stg_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
