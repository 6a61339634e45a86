-- Season totals and per-match rates for players with at least three matches for a team in a competition.
WITH rows AS (
    SELECT p.*, s.competition_id,
           CASE WHEN month(p.match_date) >= 8
                THEN CAST(year(p.match_date) AS VARCHAR) || '/' || CAST(year(p.match_date) + 1 AS VARCHAR)
                ELSE CAST(year(p.match_date) - 1 AS VARCHAR) || '/' || CAST(year(p.match_date) AS VARCHAR) END
               AS season
    FROM player_match_stats p LEFT JOIN stg_matches s ON p.match_id = s.match_id
), g AS (
    SELECT player_id, player_name, team_id, team_name, season, competition_id,
           count(DISTINCT match_id) AS n,
           CAST(sum(passes_attempted) AS BIGINT) AS total_passes_attempted,
           CAST(sum(passes_completed) AS BIGINT) AS total_passes_completed,
           CAST(sum(progressive_passes) AS BIGINT) AS total_progressive_passes,
           CAST(sum(total_shots) AS BIGINT) AS total_shots,
           CAST(sum(total_goals) AS BIGINT) AS total_goals,
           sum(total_xg) AS total_xg,
           CAST(sum(dribbles_attempted) AS BIGINT) AS total_dribbles_attempted,
           CAST(sum(dribbles_completed) AS BIGINT) AS total_dribbles_completed,
           CAST(sum(counterpressures) AS BIGINT) AS total_counterpressures
    FROM rows
    GROUP BY player_id, player_name, team_id, team_name, season, competition_id
    HAVING count(DISTINCT match_id) >= 3
)
SELECT player_id, player_name, team_id, team_name, season, competition_id,
       n AS matches_played, n * 90 AS total_minutes_estimated,
       total_passes_attempted, total_passes_completed,
       round((total_passes_completed::double / nullif(total_passes_attempted, 0) * 100)::varchar::decimal(38, 20), 2)::double AS pass_completion_pct,
       total_progressive_passes,
       round((total_progressive_passes::double / n)::varchar::decimal(38, 20), 2)::double AS progressive_passes_per_match,
       total_shots, total_goals, total_xg,
       round((total_goals - total_xg)::varchar::decimal(38, 20), 2)::double AS goals_minus_xg,
       round((total_shots::double / n)::varchar::decimal(38, 20), 2)::double AS shots_per_match,
       round((total_goals::double / n)::varchar::decimal(38, 20), 2)::double AS goals_per_match,
       round((total_xg / n)::varchar::decimal(38, 20), 2)::double AS xg_per_match,
       round((total_goals::double / nullif(total_shots, 0) * 100)::varchar::decimal(38, 20), 2)::double AS shot_conversion_pct,
       round((total_xg / nullif(total_shots, 0))::varchar::decimal(38, 20), 3)::double AS xg_per_shot,
       total_dribbles_attempted, total_dribbles_completed,
       round((total_dribbles_completed::double / nullif(total_dribbles_attempted, 0) * 100)::varchar::decimal(38, 20), 2)::double AS dribble_success_pct,
       round((total_dribbles_completed::double / n)::varchar::decimal(38, 20), 2)::double AS dribbles_completed_per_match,
       total_counterpressures,
       round((total_counterpressures::double / n)::varchar::decimal(38, 20), 2)::double AS counterpressures_per_match
FROM g
ORDER BY season DESC, total_goals DESC
