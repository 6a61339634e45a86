-- One row per match: teams, first-listed managers, venue, referee and score.
WITH flat AS (
    SELECT match_id,
           competition['competition_id'] AS competition_id,
           season['season_id'] AS season_id,
           CASE WHEN regexp_full_match(match_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(match_date AS DATE) END
               AS match_date,
           kick_off,
           home_team['home_team_id'] AS home_team_id,
           away_team['away_team_id'] AS away_team_id,
           home_team['managers'][1]['id'] AS home_manager_id,
           away_team['managers'][1]['id'] AS away_manager_id,
           stadium['id'] AS stadium_id,
           referee['id'] AS referee_id,
           home_score, away_score,
           competition_stage['name'] AS competition_stage
    FROM match_records
)
SELECT match_id, competition_id, season_id, match_date, kick_off, home_team_id, away_team_id,
       home_manager_id, away_manager_id, stadium_id, referee_id, home_score, away_score,
       competition_stage
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY match_id
        ORDER BY competition_id ASC NULLS FIRST, season_id ASC NULLS FIRST, match_date ASC NULLS FIRST,
                 kick_off ASC NULLS FIRST, home_team_id ASC NULLS FIRST, away_team_id ASC NULLS FIRST,
                 home_manager_id ASC NULLS FIRST, away_manager_id ASC NULLS FIRST,
                 stadium_id ASC NULLS FIRST, referee_id ASC NULLS FIRST, home_score ASC NULLS FIRST,
                 away_score ASC NULLS FIRST, competition_stage ASC NULLS FIRST) AS rn
    FROM flat
) WHERE rn = 1
