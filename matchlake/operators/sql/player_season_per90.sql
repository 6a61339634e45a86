-- Season rates per 90 minutes on the pitch.
WITH totals AS (
    SELECT m.player_id, m.team_id, s.season, d.competition_id, count(*) AS matches_played, sum(m.seconds) / 60 AS minutes_played,
           sum(coalesce(p.total_goals, 0)) AS goals, sum(coalesce(p.total_xg, 0)) AS xg, sum(coalesce(p.total_shots, 0)) AS shots,
           sum(coalesce(p.passes_completed, 0)) AS passes, sum(coalesce(p.progressive_passes, 0)) AS progressive,
           sum(coalesce(p.counterpressures, 0)) AS counterpressures
    FROM player_minutes m
    LEFT JOIN player_match_stats p ON p.match_id = m.match_id AND p.team_id = m.team_id AND p.player_id = m.player_id
    LEFT JOIN dim_match d ON d.match_id = m.match_id
    LEFT JOIN match_seasons s ON s.match_id = m.match_id
    GROUP BY m.player_id, m.team_id, s.season, d.competition_id
)
SELECT player_id, team_id, season, competition_id, matches_played, minutes_played,
       round(goals / minutes_played * 90, 2) AS goals_per90, round(xg / minutes_played * 90, 2) AS xg_per90,
       round(shots / minutes_played * 90, 2) AS shots_per90, round(passes / minutes_played * 90, 2) AS passes_completed_per90,
       round(progressive / minutes_played * 90, 2) AS progressive_passes_per90,
       round(counterpressures / minutes_played * 90, 2) AS counterpressures_per90
FROM totals WHERE matches_played >= 3
