-- Staged matches with the winning team (NULL for a draw or a missing score).
SELECT match_id, season_id, competition_id, match_date, home_team_id, away_team_id,
       home_score, away_score,
       CASE WHEN home_score > away_score THEN home_team_id
            WHEN away_score > home_score THEN away_team_id END AS winner_team_id
FROM dim_match
