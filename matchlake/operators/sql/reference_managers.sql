-- Manager names that can be search targets: not blank and not a '<team> Manager' placeholder,
-- or every name when none qualifies.
WITH names AS (SELECT DISTINCT manager_name FROM manager_profile_names WHERE manager_name IS NOT NULL),
real AS (
    SELECT manager_name FROM names
    WHERE regexp_matches(manager_name, '\S') AND NOT suffix(manager_name, ' Manager')
)
SELECT manager_name FROM real
UNION ALL
SELECT manager_name FROM names WHERE NOT EXISTS (SELECT 1 FROM real)
ORDER BY manager_name
