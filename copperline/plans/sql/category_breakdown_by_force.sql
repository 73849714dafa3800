SELECT falls_within, crime_type, crimes,
       CASE WHEN crimes = 0 OR sum(crimes) OVER (PARTITION BY falls_within) = 0 THEN 0.0
            ELSE crimes / sum(crimes) OVER (PARTITION BY falls_within) END AS share
FROM (SELECT falls_within, crime_type, CAST(sum(crimes) AS BIGINT) AS crimes FROM crimes_by_area_force_month_type GROUP BY ALL)
