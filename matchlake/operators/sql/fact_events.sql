-- Every raw event flattened to one typed row, linked to its event type (repeats kept).
WITH flat AS (
    SELECT id AS event_id,
           TRY_CAST(regexp_extract(file_name, '(\d+)\.json$', 1) AS BIGINT) AS match_id,
           team['id'] AS team_id, player['id'] AS player_id,
           possession AS possession_id, possession_team['id'] AS possession_team_id,
           period, minute, second, "timestamp", play_pattern['id'] AS play_pattern_id, duration,
           "type"['id'] AS t_id,
           coalesce("pass"['type']['id'], shot['type']['id'], duel['type']['id'],
                    foul_committed['type']['id'], goalkeeper['type']['id'],
                    dribble['outcome']['id'], interception['outcome']['id']) AS s_id,
           location[1] AS location_x, location[2] AS location_y,
           CASE WHEN "pass" IS NOT NULL THEN "pass"['end_location']
                WHEN carry IS NOT NULL THEN carry['end_location']
                ELSE shot['end_location'] END AS end_loc,
           "pass"['length'] AS pass_length, "pass"['angle'] AS pass_angle,
           "pass"['height']['name'] AS pass_height, "pass"['outcome']['name'] AS pass_outcome,
           "pass"['recipient']['id'] AS pass_recipient_id,
           carry['end_location'][1] AS carry_end_x, carry['end_location'][2] AS carry_end_y,
           shot['xg'] AS shot_xg, shot['outcome']['name'] AS shot_outcome,
           shot['technique']['name'] AS shot_technique, shot['body_part']['name'] AS shot_body_part,
           shot['end_location'][1] AS shot_end_location_x, shot['end_location'][2] AS shot_end_location_y,
           dribble['outcome']['name'] AS dribble_outcome,
           CASE WHEN foul_committed IS NOT NULL THEN foul_committed['type']['name']
                WHEN foul_won IS NOT NULL THEN 'Foul Won' END AS foul_type,
           block['deflection'] AS block_deflection,
           clearance['body_part']['name'] AS clearance_body_part,
           interception['outcome']['name'] AS interception_outcome,
           under_pressure, counterpress, off_camera, related_events AS related_event_ids
    FROM match_events
)
SELECT f.event_id, f.match_id, f.team_id, f.player_id, f.possession_id, f.possession_team_id,
       f.period, f.minute, f.second, f."timestamp", f.play_pattern_id, f.duration, d.event_type_sk,
       f.location_x, f.location_y, f.end_loc[1] AS end_location_x, f.end_loc[2] AS end_location_y,
       f.pass_length, f.pass_angle, f.pass_height, f.pass_outcome, f.pass_recipient_id,
       f.carry_end_x, f.carry_end_y, f.shot_xg, f.shot_outcome, f.shot_technique, f.shot_body_part,
       f.shot_end_location_x, f.shot_end_location_y, f.dribble_outcome, f.foul_type,
       f.block_deflection, f.clearance_body_part, f.interception_outcome,
       f.under_pressure, f.counterpress, f.off_camera, f.related_event_ids
FROM flat f
LEFT JOIN dim_event_type d
  ON f.t_id = d.source_type_id AND f.s_id IS NOT DISTINCT FROM d.source_subtype_id
