-- Team-seasons with at least five matches, with their manager (or '<team> Manager') and profile id.
SELECT f.team_id, f.team_name, f.season, f.matches_played,
       coalesce(a.manager_name, f.team_name || ' Manager') AS manager_name,
       coalesce(a.manager_name, f.team_name || ' Manager') || ' (' || f.team_name || ' ' || f.season || ')'
           AS profile_id
FROM team_season_features f
LEFT JOIN attach_managers a ON f.team_id = a.team_id AND f.season = a.season
WHERE f.matches_played >= 5
