-- Recorded score beside goals counted from the events, per match and side.
WITH ev AS (
    SELECT e.*, t.event_type_name AS type_name
    FROM distinct_events e LEFT JOIN dim_event_type t ON e.event_type_sk = t.event_type_sk
), sides AS (
    SELECT match_id, 'home' AS side, home_team_id AS team_id, away_team_id AS other_id,
           home_score AS recorded_goals FROM stg_matches
    UNION ALL
    SELECT match_id, 'away', away_team_id, home_team_id, away_score FROM stg_matches
), counted AS (
    SELECT s.match_id, s.side, s.team_id, s.recorded_goals,
           (SELECT count(*) FROM ev WHERE ev.match_id = s.match_id AND ev.team_id = s.team_id
                                    AND ev.is_goal AND ev.period BETWEEN 1 AND 4) AS event_goals,
           (SELECT count(*) FROM ev WHERE ev.match_id = s.match_id AND ev.team_id = s.other_id
                                    AND ev.type_name = 'Own Goal Against') AS own_goals_for,
           (SELECT count(*) FROM ev WHERE ev.match_id = s.match_id AND ev.team_id = s.team_id
                                    AND ev.is_goal AND ev.period = 5) AS shootout_goals
    FROM sides s
)
SELECT match_id, side, team_id, recorded_goals, event_goals, own_goals_for, shootout_goals,
       recorded_goals = event_goals + own_goals_for AS matches_score
FROM counted
