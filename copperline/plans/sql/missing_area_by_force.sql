SELECT falls_within, rows, null_area_rows, rows = null_area_rows AS structural,
       CAST(rank() OVER (ORDER BY null_area_rows DESC) AS INTEGER) AS rank
FROM (SELECT falls_within, count(*) AS rows, count(*) FILTER (WHERE lsoa_code IS NULL) AS null_area_rows FROM fct_crimes GROUP BY falls_within)
