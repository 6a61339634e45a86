-- One row per competition id: the candidate whose attributes, in order, are smallest.
SELECT competition_id, competition_name, country, competition_gender,
       competition_youth, competition_international
FROM (
    SELECT competition_id, competition_name, country_name AS country, competition_gender,
           competition_youth, competition_international,
           row_number() OVER (
               PARTITION BY competition_id
               ORDER BY competition_name ASC NULLS FIRST, country_name ASC NULLS FIRST,
                        competition_gender ASC NULLS FIRST, competition_youth ASC NULLS FIRST,
                        competition_international ASC NULLS FIRST) AS rn
    FROM competitions
) WHERE rn = 1
