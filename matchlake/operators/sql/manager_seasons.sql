-- Every manager season profile with its display label.
SELECT manager_name, profile_id, team_id, season,
       season || ' @ ' || team_name || ' (' || CAST(matches_played AS VARCHAR) || ' matches)' AS label
FROM manager_profile_names
