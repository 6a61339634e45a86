-- Season label of every match, turning over on 1 August.
SELECT match_id, match_date,
       CASE WHEN month(match_date) >= 8
            THEN CAST(year(match_date) AS VARCHAR) || '/' || CAST(year(match_date) + 1 AS VARCHAR)
            ELSE CAST(year(match_date) - 1 AS VARCHAR) || '/' || CAST(year(match_date) AS VARCHAR) END AS season
FROM dim_match
