WITH l AS (SELECT longitude, latitude FROM fct_crimes
           WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0))
SELECT longitude, latitude, CAST(count(*) AS DOUBLE) AS approx_records FROM l
GROUP BY longitude, latitude HAVING count(*) * 1000 >= (SELECT count(*) FROM l)
