-- Two rows per match, one per side, with opponent and result from the score.
WITH sides AS (
    SELECT match_id, home_team_id AS team_id, true AS is_home, match_date,
           away_team_id AS opponent_team_id, home_score AS goals_for, away_score AS goals_against
    FROM stg_matches
    UNION ALL
    SELECT match_id, away_team_id, false, match_date, home_team_id, away_score, home_score
    FROM stg_matches
)
SELECT *, CASE WHEN goals_for > goals_against THEN 'Win'
               WHEN goals_for = goals_against THEN 'Draw' ELSE 'Loss' END AS match_result
FROM sides
