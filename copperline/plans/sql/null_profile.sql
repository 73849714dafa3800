SELECT column_name, (SELECT count(*) FROM fct_crimes) AS rows, nulls, nulls = (SELECT count(*) FROM fct_crimes) AS all_null, zeros
FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls, NULL::BIGINT AS zeros FROM fct_crimes
  UNION ALL SELECT 'crime_id', count(*) FILTER (WHERE crime_id IS NULL), NULL FROM fct_crimes
  UNION ALL SELECT 'month', count(*) FILTER (WHERE month IS NULL), NULL FROM fct_crimes
  UNION ALL SELECT 'reported_by', count(*) FILTER (WHERE reported_by IS NULL), NULL FROM fct_crimes
  UNION ALL SELECT 'falls_within', count(*) FILTER (WHERE falls_within IS NULL), NULL FROM fct_crimes
  UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL), count(*) FILTER (WHERE longitude = 0) FROM fct_crimes
  UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL), count(*) FILTER (WHERE latitude = 0) FROM fct_crimes
  UNION ALL SELECT 'location', count(*) FILTER (WHERE location IS NULL), NULL FROM fct_crimes
  UNION ALL SELECT 'lsoa_code', count(*) FILTER (WHERE lsoa_code IS NULL), NULL FROM fct_crimes
  UNION ALL SELECT 'lsoa_name', count(*) FILTER (WHERE lsoa_name IS NULL), NULL FROM fct_crimes
  UNION ALL SELECT 'crime_type', count(*) FILTER (WHERE crime_type IS NULL), NULL FROM fct_crimes
  UNION ALL SELECT 'last_outcome_category', count(*) FILTER (WHERE last_outcome_category IS NULL), NULL FROM fct_crimes
)
