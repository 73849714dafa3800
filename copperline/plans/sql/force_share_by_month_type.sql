SELECT f.month, coalesce(n.crimes, 0)::BIGINT AS total_crimes, coalesce(f.falls_within, 'Censored') AS falls_within,
       f.fc AS falls_within_crimes,
       CASE WHEN f.fc = 0 OR coalesce(n.crimes, 0) = 0 THEN 0.0 ELSE f.fc::DOUBLE / n.crimes END AS crime_proportion,
       f.crime_type
FROM (SELECT month, crime_type, falls_within, CAST(sum(crimes) AS BIGINT) AS fc
      FROM crimes_by_area_force_month_type GROUP BY ALL) f
LEFT JOIN crimes_by_month_type n ON n.month IS NOT DISTINCT FROM f.month AND n.crime_type IS NOT DISTINCT FROM f.crime_type
