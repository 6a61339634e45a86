-- Degree centrality of each player in each match's passing network, plain and weighted.
WITH edges AS (
    SELECT * FROM passing_network
), nodes AS (
    SELECT match_id, team_id, passer_player_id AS player_id FROM edges WHERE passer_player_id IS NOT NULL
    UNION
    SELECT match_id, team_id, recipient_player_id FROM edges WHERE recipient_player_id IS NOT NULL
)
SELECT n.match_id, n.team_id, n.player_id,
       (SELECT count(DISTINCT e.recipient_player_id) FROM edges e
         WHERE e.match_id IS NOT DISTINCT FROM n.match_id AND e.team_id IS NOT DISTINCT FROM n.team_id AND e.passer_player_id = n.player_id) AS out_degree,
       (SELECT count(DISTINCT e.passer_player_id) FROM edges e
         WHERE e.match_id IS NOT DISTINCT FROM n.match_id AND e.team_id IS NOT DISTINCT FROM n.team_id AND e.recipient_player_id = n.player_id) AS in_degree,
       (SELECT CAST(coalesce(sum(e.pass_count), 0) AS BIGINT) FROM edges e
         WHERE e.match_id IS NOT DISTINCT FROM n.match_id AND e.team_id IS NOT DISTINCT FROM n.team_id AND e.passer_player_id = n.player_id) AS out_weight,
       (SELECT CAST(coalesce(sum(e.pass_count), 0) AS BIGINT) FROM edges e
         WHERE e.match_id IS NOT DISTINCT FROM n.match_id AND e.team_id IS NOT DISTINCT FROM n.team_id AND e.recipient_player_id = n.player_id) AS in_weight
FROM nodes n
