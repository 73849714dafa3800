SELECT id, crime_id, CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month, reported_by, falls_within,
       longitude, latitude, location, lsoa_code, lsoa_name, crime_type, last_outcome_category
FROM raw_crimes
