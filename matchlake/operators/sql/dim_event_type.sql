-- One row per (type, subtype) id pair with its smallest spellings, numbered from 0.
WITH pairs AS (
    SELECT "type"['id'] AS source_type_id, "type"['name'] AS event_type_name,
           coalesce("pass"['type']['id'], shot['type']['id'], duel['type']['id'],
                    foul_committed['type']['id'], goalkeeper['type']['id'],
                    dribble['outcome']['id'], interception['outcome']['id']) AS source_subtype_id,
           coalesce("pass"['type']['name'], shot['type']['name'], duel['type']['name'],
                    foul_committed['type']['name'], goalkeeper['type']['name'],
                    dribble['outcome']['name'], interception['outcome']['name']) AS event_subtype_name
    FROM match_events
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_type_id, source_subtype_id
            ORDER BY event_type_name ASC NULLS FIRST, event_subtype_name ASC NULLS FIRST) AS rn
        FROM pairs
    ) WHERE rn = 1
)
SELECT source_type_id, event_type_name, source_subtype_id, event_subtype_name,
       'Action' AS event_category,
       CAST(row_number() OVER (ORDER BY source_type_id ASC NULLS FIRST,
                                        source_subtype_id ASC NULLS FIRST) - 1 AS BIGINT) AS event_type_sk
FROM best
