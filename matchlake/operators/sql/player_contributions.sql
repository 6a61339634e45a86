-- Each player's share of the team's completed passes, xG and counterpresses in a match.
SELECT match_id, team_id, player_id,
       passes_completed / nullif(sum(passes_completed) OVER w, 0) AS pass_share,
       total_xg / nullif(sum(total_xg) OVER w, 0) AS xg_share,
       counterpressures / nullif(sum(counterpressures) OVER w, 0) AS counterpress_share
FROM player_match_stats
WINDOW w AS (PARTITION BY match_id, team_id)
