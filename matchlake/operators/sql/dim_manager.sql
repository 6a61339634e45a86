-- One row per manager listed on either side of any match.
WITH listed AS (
    SELECT unnest(home_team['managers']) AS m FROM match_records
    UNION ALL
    SELECT unnest(away_team['managers']) AS m FROM match_records
), flat AS (
    SELECT m['id'] AS manager_id, m['name'] AS manager_name, m['nickname'] AS manager_nickname,
           CASE WHEN regexp_full_match(m['dob'], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(m['dob'] AS DATE) END
               AS manager_dob,
           m['country']['name'] AS manager_country
    FROM listed WHERE m IS NOT NULL
)
SELECT manager_id, manager_name, manager_nickname, manager_dob, manager_country
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY manager_id
        ORDER BY manager_name ASC NULLS FIRST, manager_nickname ASC NULLS FIRST,
                 manager_dob ASC NULLS FIRST, manager_country ASC NULLS FIRST) AS rn
    FROM flat
) WHERE rn = 1
