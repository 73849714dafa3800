SELECT CAST(rank AS INTEGER) AS rank, longitude, latitude, records, crimes, areas FROM (
  SELECT longitude, latitude, count(*) AS records, count(crime_id) AS crimes, count(DISTINCT lsoa_code) AS areas,
         row_number() OVER (ORDER BY count(*) DESC, longitude, latitude) AS rank
  FROM fct_crimes WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)
  GROUP BY longitude, latitude) WHERE rank <= 100
