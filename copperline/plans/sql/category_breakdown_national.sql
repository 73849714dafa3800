SELECT crime_type, crimes, CASE WHEN crimes = 0 OR sum(crimes) OVER () = 0 THEN 0.0 ELSE crimes / sum(crimes) OVER () END AS share
FROM (SELECT crime_type, CAST(sum(crimes) AS BIGINT) AS crimes FROM crimes_by_area_force_month_type GROUP BY ALL)
