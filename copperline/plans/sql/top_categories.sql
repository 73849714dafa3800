SELECT CAST(rank AS INTEGER) AS rank, crime_type, crimes FROM (
  SELECT crime_type, crimes, row_number() OVER (ORDER BY crimes DESC, crime_type) AS rank
  FROM (SELECT crime_type, CAST(sum(crimes) AS BIGINT) AS crimes FROM crimes_by_month_type GROUP BY ALL)) WHERE rank <= 5
