-- xG balance of a team's matches, shot by shot, by whether a player was on the pitch.
WITH sheets AS (
    SELECT try_cast(regexp_extract(file_name, '(\d+)\.json$', 1) AS bigint) AS match_id, team_id, unnest(lineup) AS p FROM lineup_sheets
), listed AS (
    SELECT match_id, team_id, p.player_id AS player_id, unnest(p.positions) AS s FROM sheets
), spells AS (
    SELECT match_id, team_id, player_id, 60 * split_part(s."from", ':', 1)::bigint + split_part(s."from", ':', 2)::bigint AS start,
           CASE WHEN s."to" IS NOT NULL THEN 60 * split_part(s."to", ':', 1)::bigint + split_part(s."to", ':', 2)::bigint END AS stop
    FROM listed WHERE regexp_full_match(s."from", '\d{2,4}:[0-5]\d') AND (s."to" IS NULL OR regexp_full_match(s."to", '\d{2,4}:[0-5]\d'))
), ends AS (
    SELECT match_id, max(match_seconds) AS match_end FROM stg_events WHERE period BETWEEN 1 AND 4 GROUP BY match_id
), played AS (
    SELECT m.*, greatest(coalesce(e.match_end, 5400) - m.seconds, 0) AS rest, s.season
    FROM player_minutes m LEFT JOIN ends e USING (match_id) LEFT JOIN match_seasons s USING (match_id) WHERE m.player_id IS NOT NULL
), shots AS (
    SELECT d.match_id, d.team_id AS shooter, d.match_seconds, coalesce(d.shot_xg, 0) AS xg
    FROM distinct_events d JOIN dim_event_type t USING (event_type_sk) WHERE t.event_type_name = 'Shot' AND d.period BETWEEN 1 AND 4
), sided AS (
    SELECT p.match_id, p.team_id, p.player_id, CASE WHEN x.shooter = p.team_id THEN x.xg ELSE -x.xg END AS xg,
           EXISTS (SELECT 1 FROM spells s WHERE s.match_id = p.match_id AND s.team_id = p.team_id AND s.player_id = p.player_id
                   AND x.match_seconds >= s.start AND (s.stop IS NULL OR x.match_seconds < s.stop)) AS is_on
    FROM played p JOIN shots x ON x.match_id = p.match_id
), balances AS (
    SELECT match_id, team_id, player_id, coalesce(sum(xg) FILTER (is_on), 0) AS xg_on, coalesce(sum(xg) FILTER (NOT is_on), 0) AS xg_off
    FROM sided GROUP BY ALL
), totals AS (
    SELECT p.player_id, p.team_id, p.season, count(*) AS matches, sum(p.seconds)::double / 60 AS minutes_on, sum(p.rest)::double / 60 AS minutes_off,
           coalesce(sum(b.xg_on), 0)::double AS xg_difference_on, coalesce(sum(b.xg_off), 0)::double AS xg_difference_off
    FROM played p LEFT JOIN balances b USING (match_id, team_id, player_id) GROUP BY ALL
)
SELECT *, 90 * (xg_difference_on / minutes_on - xg_difference_off / nullif(minutes_off, 0)) AS impact_per90 FROM totals
