-- Seconds on the pitch per match, team and player: every second that a spell covers, counted once.
WITH sheets AS (
    SELECT try_cast(regexp_extract(file_name, '(\d+)\.json$', 1) AS bigint) AS match_id, team_id, unnest(lineup) AS p
    FROM lineup_sheets
), listed AS (
    SELECT match_id, team_id, p.player_id AS player_id, unnest(p.positions) AS s FROM sheets WHERE match_id IS NOT NULL
), ends AS (
    SELECT match_id, max(match_seconds) AS match_end FROM stg_events
    WHERE period BETWEEN 1 AND 4 AND match_id IS NOT NULL GROUP BY match_id
), spells AS (
    SELECT l.match_id, l.team_id, l.player_id,
           CASE WHEN regexp_full_match(s."from", '\d{2,4}:[0-5]\d')
                THEN 60 * split_part(s."from", ':', 1)::bigint + split_part(s."from", ':', 2)::bigint END AS start,
           CASE WHEN s."to" IS NULL THEN coalesce(e.match_end, 5400)
                WHEN regexp_full_match(s."to", '\d{2,4}:[0-5]\d')
                THEN 60 * split_part(s."to", ':', 1)::bigint + split_part(s."to", ':', 2)::bigint END AS stop
    FROM listed l LEFT JOIN ends e ON e.match_id = l.match_id
), covered AS (
    SELECT DISTINCT match_id, team_id, player_id, unnest(range(start, stop)) AS second FROM spells WHERE stop > start
)
SELECT match_id, team_id, player_id, count(*) AS seconds, count(*) / 60 AS minutes
FROM covered GROUP BY match_id, team_id, player_id
