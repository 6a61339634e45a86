-- Directed passer-to-recipient edges with at least three successful passes, with node positions.
WITH edges AS (
    SELECT match_id, team_id, player_id AS passer_player_id, pass_recipient_id AS recipient_player_id,
           count(*) AS pass_count
    FROM distinct_events
    WHERE is_pass_successful AND pass_recipient_id IS NOT NULL
    GROUP BY match_id, team_id, player_id, pass_recipient_id
    HAVING count(*) > 2
)
SELECT e.match_id, e.team_id, e.passer_player_id, e.recipient_player_id, e.pass_count,
       p.avg_x AS passer_x, p.avg_y AS passer_y, r.avg_x AS recipient_x, r.avg_y AS recipient_y
FROM edges e
LEFT JOIN player_pass_locations p ON e.match_id = p.match_id AND e.passer_player_id = p.player_id
LEFT JOIN player_pass_locations r ON e.match_id = r.match_id AND e.recipient_player_id = r.player_id
