SELECT lsoa_code, crime_type, crimes,
       CASE WHEN crimes = 0 OR sum(crimes) OVER (PARTITION BY lsoa_code) = 0 THEN 0.0 ELSE crimes / sum(crimes) OVER (PARTITION BY lsoa_code) END AS share
FROM (SELECT lsoa_code, crime_type, CAST(sum(crimes) AS BIGINT) AS crimes FROM crimes_by_area_force_month_type
      WHERE lsoa_code IS NOT NULL AND year(month) = (SELECT max(year(month)) FROM crimes_by_area_force_month_type) GROUP BY ALL)
