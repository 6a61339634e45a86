-- One row per player listed on any lineup sheet, with typed placeholder attributes.
WITH listed AS (SELECT unnest(lineup) AS p FROM lineup_sheets),
flat AS (
    SELECT p['player_id'] AS player_id, p['player_name'] AS player_name,
           p['player_nickname'] AS nickname, p['country']['name'] AS country
    FROM listed WHERE p IS NOT NULL
)
SELECT player_id, player_name, nickname, country,
       CAST(NULL AS VARCHAR) AS birth_date, CAST(NULL AS VARCHAR) AS role,
       CAST(NULL AS VARCHAR) AS footedness, CAST(NULL AS INTEGER) AS height,
       CAST(NULL AS INTEGER) AS weight
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY player_id
        ORDER BY player_name ASC NULLS FIRST, nickname ASC NULLS FIRST, country ASC NULLS FIRST) AS rn
    FROM flat
) WHERE rn = 1
