-- One row per stadium id seen in match records; city is not provided.
SELECT stadium_id, stadium_name, country, CAST(NULL AS VARCHAR) AS city
FROM (
    SELECT stadium['id'] AS stadium_id, stadium['name'] AS stadium_name,
           stadium['country']['name'] AS country,
           row_number() OVER (PARTITION BY stadium['id']
                              ORDER BY stadium['name'] ASC NULLS FIRST,
                                       stadium['country']['name'] ASC NULLS FIRST) AS rn
    FROM match_records WHERE stadium['id'] IS NOT NULL
) WHERE rn = 1
