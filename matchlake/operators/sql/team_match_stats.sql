-- Per match and side: result, xG for and against, passes, shots, counterpresses, possession.
WITH total AS (
    SELECT match_id, sum(duration) AS match_duration FROM distinct_events GROUP BY match_id
)
SELECT f.match_id, f.team_id, f.match_date, t.team_name, f.opponent_team_id, f.match_result,
       own.total_team_xg, own.total_team_goals, opp.total_team_xg AS opponent_xg,
       own.total_team_xg - opp.total_team_xg AS xg_difference,
       own.total_passes, own.total_shots, own.total_pressures,
       round((coalesce(ps.team_duration, 0) / nullif(tot.match_duration, 0) * 100)::varchar::decimal(38, 20), 2)::double
           AS possession_pct
FROM team_fixtures f
LEFT JOIN dim_team t ON f.team_id = t.team_id
LEFT JOIN team_match_totals own ON f.match_id = own.match_id AND f.team_id = own.team_id
LEFT JOIN team_match_totals opp ON f.match_id = opp.match_id AND f.opponent_team_id = opp.team_id
LEFT JOIN possession_share ps ON f.match_id = ps.match_id AND f.team_id = ps.possession_team_id
LEFT JOIN total tot ON f.match_id = tot.match_id
