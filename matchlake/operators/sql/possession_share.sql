-- Share of each match's event duration per possession team, rounded half up to 2 places.
WITH team AS (
    SELECT match_id, possession_team_id, sum(duration) AS team_duration
    FROM distinct_events GROUP BY match_id, possession_team_id
), total AS (
    SELECT match_id, sum(duration) AS match_duration FROM distinct_events GROUP BY match_id
)
SELECT t.match_id, t.possession_team_id, t.team_duration, m.match_duration,
       round((t.team_duration / nullif(m.match_duration, 0) * 100)::varchar::decimal(38, 20), 2)::double
           AS possession_pct
FROM team t JOIN total m ON t.match_id IS NOT DISTINCT FROM m.match_id
