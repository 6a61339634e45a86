-- The fifteen configured checks with their failure counts.
WITH r(check_name, failures) AS (
    SELECT 'stg_events.event_id not_null', (SELECT count(*) FROM stg_events WHERE event_id IS NULL)
    UNION ALL SELECT 'stg_events.event_id unique', (SELECT count(*) FROM check_event_id_unique)
    UNION ALL SELECT 'stg_events.match_id not_null', (SELECT count(*) FROM stg_events WHERE match_id IS NULL)
    UNION ALL SELECT 'stg_events.match_id relationship stg_matches.match_id',
                     (SELECT count(*) FROM check_event_match_relationship)
    UNION ALL SELECT 'stg_events.shot_xg range 0..1', (SELECT count(*) FROM check_shot_xg_range)
    UNION ALL SELECT 'stg_matches.match_id not_null', (SELECT count(*) FROM stg_matches WHERE match_id IS NULL)
    UNION ALL SELECT 'stg_matches.match_id unique',
                     (SELECT count(*) FROM check_match_keys WHERE "check" = 'match_id unique')
    UNION ALL SELECT 'stg_matches.home_score min 0', (SELECT count(*) FROM stg_matches WHERE home_score < 0)
    UNION ALL SELECT 'stg_players.player_id not_null', (SELECT count(*) FROM dim_player WHERE player_id IS NULL)
    UNION ALL SELECT 'stg_players.player_id unique',
                     (SELECT count(*) FROM check_player_keys WHERE "check" = 'player_id unique')
    UNION ALL SELECT 'player_match_stats (match_id, player_id) unique',
                     (SELECT count(*) FROM check_player_match_grain WHERE "check" = 'match_id player_id unique')
    UNION ALL SELECT 'player_match_stats.match_id not_null',
                     (SELECT count(*) FROM player_match_stats WHERE match_id IS NULL)
    UNION ALL SELECT 'player_match_stats.total_goals min 0',
                     (SELECT count(*) FROM player_match_stats WHERE total_goals < 0)
    UNION ALL SELECT 'team_match_stats.match_result in Win/Loss/Draw',
                     (SELECT count(*) FROM check_team_match_values WHERE "check" = 'match_result accepted')
    UNION ALL SELECT 'team_match_stats.possession_pct range 0..100',
                     (SELECT count(*) FROM check_team_match_values WHERE "check" = 'possession_pct range')
)
SELECT check_name, failures, failures = 0 AS passed FROM r
