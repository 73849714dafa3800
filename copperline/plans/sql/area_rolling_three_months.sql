WITH per AS (SELECT lsoa_code, crime_type, month, CAST(sum(crimes) AS BIGINT) AS crimes
             FROM crimes_by_area_force_month_type WHERE lsoa_code IS NOT NULL GROUP BY ALL)
SELECT c.lsoa_code, c.crime_type, c.month, c.crimes,
       (SELECT CAST(sum(p.crimes) AS BIGINT) FROM per p WHERE p.lsoa_code = c.lsoa_code AND p.crime_type IS NOT DISTINCT FROM c.crime_type
          AND p.month BETWEEN c.month - INTERVAL 2 MONTH AND c.month) AS rolling_3m,
       (SELECT count(*) FROM per p WHERE p.lsoa_code = c.lsoa_code AND p.crime_type IS NOT DISTINCT FROM c.crime_type
          AND p.month BETWEEN c.month - INTERVAL 2 MONTH AND c.month) AS months_present
FROM per c
