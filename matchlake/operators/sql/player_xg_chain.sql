-- xG of the possessions each player took part in, with and without those in which they shot.
WITH ev AS (
    SELECT DISTINCT e.*, t.event_type_name = 'Shot' AS shot
    FROM fact_events e LEFT JOIN dim_event_type t ON e.event_type_sk = t.event_type_sk
    WHERE e.period BETWEEN 1 AND 4 AND e.match_id IS NOT NULL AND e.team_id = e.possession_team_id
), possession AS (
    SELECT match_id, possession_id, team_id, sum(CASE WHEN shot THEN coalesce(shot_xg, 0) ELSE 0 END) AS xg
    FROM ev GROUP BY match_id, possession_id, team_id
), part AS (
    SELECT match_id, possession_id, team_id, player_id, count(*) FILTER (WHERE shot) AS shots
    FROM ev WHERE player_id IS NOT NULL GROUP BY match_id, possession_id, team_id, player_id
)
SELECT p.player_id, p.team_id, s.season, count(*) AS possessions, sum(o.xg) AS xg_chain,
       sum(CASE WHEN p.shots = 0 THEN o.xg ELSE 0 END) AS xg_buildup
FROM part p
JOIN possession o ON o.match_id = p.match_id AND o.possession_id IS NOT DISTINCT FROM p.possession_id AND o.team_id = p.team_id
LEFT JOIN match_seasons s ON s.match_id = p.match_id
GROUP BY p.player_id, p.team_id, s.season
