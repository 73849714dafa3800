SELECT CAST(sum(crimes) AS BIGINT) AS crimes, month, crime_type
FROM crimes_by_area_force_month_type GROUP BY month, crime_type
