-- One row per season id with its name and the smallest competition id.
SELECT season_id, season_name, competition_id
FROM (
    SELECT season_id, season_name, competition_id,
           row_number() OVER (PARTITION BY season_id
                              ORDER BY season_name ASC NULLS FIRST, competition_id ASC NULLS FIRST) AS rn
    FROM competitions
) WHERE rn = 1
