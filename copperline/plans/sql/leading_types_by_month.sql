SELECT falls_within, month, crime_type, crimes, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY falls_within, month ORDER BY crimes DESC, crime_type) AS rank
  FROM (SELECT falls_within, month, crime_type, CAST(sum(crimes) AS BIGINT) AS crimes FROM crimes_by_area_force_month_type GROUP BY ALL)
  WHERE crimes > 0) WHERE rank <= 3
