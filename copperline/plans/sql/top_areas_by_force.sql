SELECT falls_within, CAST(rank AS INTEGER) AS rank, lsoa_code, crimes FROM (
  SELECT *, row_number() OVER (PARTITION BY falls_within ORDER BY crimes DESC, lsoa_code) AS rank
  FROM (SELECT falls_within, lsoa_code, count(crime_id) AS crimes FROM fct_crimes
        WHERE lsoa_code IS NOT NULL AND year(month) = (SELECT max(year(month)) FROM fct_crimes) GROUP BY ALL)) WHERE rank <= 10
