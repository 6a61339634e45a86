-- One row per listed player of every lineup sheet, with the first listed position.
WITH listed AS (
    SELECT TRY_CAST(regexp_extract(file_name, '(\d+)\.json$', 1) AS BIGINT) AS match_id,
           team_id, unnest(lineup) AS p
    FROM lineup_sheets
)
SELECT match_id, team_id, p['player_id'] AS player_id, p['jersey_number'] AS shirt_number,
       p['positions'][1]['position_id'] AS position_id,
       p['positions'][1]['position'] AS position_name,
       p['positions'][1]['position_id'] IS NOT NULL AS is_starter
FROM listed
