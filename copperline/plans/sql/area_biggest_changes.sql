SELECT * FROM (
  SELECT 'rise' AS direction, row_number() OVER (ORDER BY crime_change DESC, lsoa_code) AS rank,
         lsoa_code, crime_change, crime_change_pct, cy_crimes, ly_crimes FROM change_map_rows WHERE crime_change > 0
  UNION ALL
  SELECT 'fall', row_number() OVER (ORDER BY crime_change ASC, lsoa_code),
         lsoa_code, crime_change, crime_change_pct, cy_crimes, ly_crimes FROM change_map_rows WHERE crime_change < 0
) WHERE rank <= 10
