-- One row per referee id seen in match records.
SELECT referee_id, referee_name, country
FROM (
    SELECT referee['id'] AS referee_id, referee['name'] AS referee_name,
           referee['country']['name'] AS country,
           row_number() OVER (PARTITION BY referee['id']
                              ORDER BY referee['name'] ASC NULLS FIRST,
                                       referee['country']['name'] ASC NULLS FIRST) AS rn
    FROM match_records WHERE referee['id'] IS NOT NULL
) WHERE rn = 1
