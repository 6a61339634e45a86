-- The seven style features of every team-season, NULL as 0, scaled to mean 0 and variance 1.
WITH f AS (
    SELECT team_id, team_name, season,
           coalesce(avg_possession, 0) AS f0, coalesce(avg_passes, 0) AS f1, coalesce(avg_shots, 0) AS f2,
           coalesce(avg_xg, 0) AS f3, coalesce(pressing_intensity, 0) AS f4,
           coalesce(avg_shot_quality, 0) AS f5, coalesce(team_width, 0) AS f6
    FROM team_season_features
), st AS (
    SELECT avg(f0) m0, stddev_pop(f0) s0, avg(f1) m1, stddev_pop(f1) s1, avg(f2) m2, stddev_pop(f2) s2,
           avg(f3) m3, stddev_pop(f3) s3, avg(f4) m4, stddev_pop(f4) s4, avg(f5) m5, stddev_pop(f5) s5,
           avg(f6) m6, stddev_pop(f6) s6
    FROM f
)
SELECT team_id, team_name, season,
       [CASE WHEN s0 = 0 THEN 0.0 ELSE (f0 - m0) / s0 END,
        CASE WHEN s1 = 0 THEN 0.0 ELSE (f1 - m1) / s1 END,
        CASE WHEN s2 = 0 THEN 0.0 ELSE (f2 - m2) / s2 END,
        CASE WHEN s3 = 0 THEN 0.0 ELSE (f3 - m3) / s3 END,
        CASE WHEN s4 = 0 THEN 0.0 ELSE (f4 - m4) / s4 END,
        CASE WHEN s5 = 0 THEN 0.0 ELSE (f5 - m5) / s5 END,
        CASE WHEN s6 = 0 THEN 0.0 ELSE (f6 - m6) / s6 END] AS scaled
FROM f, st
