-- Team totals per match summed from player rows.
SELECT match_id, team_id,
       sum(total_xg) AS total_team_xg,
       CAST(sum(total_goals) AS BIGINT) AS total_team_goals,
       CAST(sum(passes_completed) AS BIGINT) AS total_passes,
       CAST(sum(total_shots) AS BIGINT) AS total_shots,
       CAST(sum(counterpressures) AS BIGINT) AS total_pressures
FROM player_match_stats GROUP BY match_id, team_id
