SELECT crime_id, count(*) AS rows,
       count(DISTINCT (month, reported_by, falls_within, longitude, latitude, location, lsoa_code, lsoa_name, crime_type, last_outcome_category)) AS distinct_rows,
       count(DISTINCT month) AS months, count(DISTINCT falls_within) AS forces
FROM fct_crimes WHERE crime_id IS NOT NULL GROUP BY crime_id HAVING count(*) >= 2
