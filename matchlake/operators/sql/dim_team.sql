-- One row per team appearing as home or away side.
WITH sides AS (
    SELECT home_team['home_team_id'] AS team_id, home_team['home_team_name'] AS team_name,
           home_team['country']['name'] AS country, home_team['home_team_gender'] AS team_gender
    FROM match_records
    UNION ALL
    SELECT away_team['away_team_id'], away_team['away_team_name'],
           away_team['country']['name'], away_team['away_team_gender']
    FROM match_records
)
SELECT team_id, team_name, country, team_gender, 'Club' AS type
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY team_id
        ORDER BY team_name ASC NULLS FIRST, country ASC NULLS FIRST, team_gender ASC NULLS FIRST) AS rn
    FROM sides
) WHERE rn = 1
