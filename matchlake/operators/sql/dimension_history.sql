-- Versions of each entity's name and country, from the smallest statement of each file time.
WITH managers AS (
    SELECT file_modified, unnest(home_team.managers) AS m FROM match_records
    UNION ALL SELECT file_modified, unnest(away_team.managers) FROM match_records
), players AS (
    SELECT file_modified, unnest(lineup) AS p FROM lineup_sheets
), said AS (
    SELECT 'team' AS dimension, home_team.home_team_id AS entity_id, file_modified, home_team.home_team_name AS name, home_team.country.name AS country FROM match_records
    UNION ALL SELECT 'team', away_team.away_team_id, file_modified, away_team.away_team_name, away_team.country.name FROM match_records
    UNION ALL SELECT 'referee', referee.id, file_modified, referee.name, referee.country.name FROM match_records
    UNION ALL SELECT 'stadium', stadium.id, file_modified, stadium.name, stadium.country.name FROM match_records
    UNION ALL SELECT 'manager', m.id, file_modified, m.name, m.country.name FROM managers
    UNION ALL SELECT 'player', p.player_id, file_modified, p.player_name, p.country.name FROM players
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dimension, entity_id, file_modified ORDER BY name NULLS FIRST, country NULLS FIRST) AS place
    FROM said WHERE entity_id IS NOT NULL
), followed AS (
    SELECT *, lag(name) OVER w AS name_before, lag(country) OVER w AS country_before, row_number() OVER w AS n
    FROM ranked WHERE place = 1 WINDOW w AS (PARTITION BY dimension, entity_id ORDER BY file_modified)
)
SELECT dimension, entity_id, file_modified AT TIME ZONE 'UTC' AS valid_from,
       lead(file_modified) OVER (PARTITION BY dimension, entity_id ORDER BY file_modified) AT TIME ZONE 'UTC' AS valid_to, name, country
FROM followed WHERE n = 1 OR name IS DISTINCT FROM name_before OR country IS DISTINCT FROM country_before
