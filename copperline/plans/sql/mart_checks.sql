WITH accepted AS (SELECT unnest(['Violence and sexual offences', 'Other theft', 'Public order', 'Other crime', 'Robbery',
                                 'Shoplifting', 'Bicycle theft', 'Burglary', 'Criminal damage and arson', 'Anti-social behaviour',
                                 'Theft from the person', 'Drugs', 'Vehicle crime', 'Possession of weapons']) AS crime_type),
r AS (
  SELECT 'fct_crimes' AS model, 'unique' AS check_name, 'id' AS columns,
         (SELECT count(*) FROM (SELECT id FROM fct_crimes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'fct_crimes', 'not_null', 'id', (SELECT count(*) FROM fct_crimes WHERE id IS NULL)
  UNION ALL SELECT 'crimes_by_area_force_month_type', 'unique_combination', 'month,falls_within,lsoa_code,crime_type,lsoa_name',
         (SELECT count(*) FROM (SELECT 1 FROM crimes_by_area_force_month_type GROUP BY month, falls_within, lsoa_code, crime_type, lsoa_name HAVING count(*) > 1))
  UNION ALL SELECT 'crimes_by_area_force_month_type', 'not_null', 'crime_type', (SELECT count(*) FROM crimes_by_area_force_month_type WHERE crime_type IS NULL)
  UNION ALL SELECT 'crimes_by_area_force_month_type', 'accepted_values', 'crime_type',
         (SELECT count(*) FROM crimes_by_area_force_month_type WHERE crime_type IS NOT NULL AND crime_type NOT IN (SELECT crime_type FROM accepted))
  UNION ALL SELECT 'crimes_by_area_force_month_type', 'not_null', 'month', (SELECT count(*) FROM crimes_by_area_force_month_type WHERE month IS NULL)
  UNION ALL SELECT 'crimes_by_month_type', 'unique_combination', 'month,crime_type',
         (SELECT count(*) FROM (SELECT 1 FROM crimes_by_month_type GROUP BY month, crime_type HAVING count(*) > 1))
  UNION ALL SELECT 'crimes_by_month_type', 'not_null', 'crime_type', (SELECT count(*) FROM crimes_by_month_type WHERE crime_type IS NULL)
  UNION ALL SELECT 'crimes_by_month_type', 'accepted_values', 'crime_type',
         (SELECT count(*) FROM crimes_by_month_type WHERE crime_type IS NOT NULL AND crime_type NOT IN (SELECT crime_type FROM accepted))
  UNION ALL SELECT 'crimes_by_month_type', 'not_null', 'month', (SELECT count(*) FROM crimes_by_month_type WHERE month IS NULL)
  UNION ALL SELECT 'crimes_by_area_month', 'unique_combination', 'lsoa_code,month',
         (SELECT count(*) FROM (SELECT 1 FROM crimes_by_area_month GROUP BY lsoa_code, month HAVING count(*) > 1))
  UNION ALL SELECT 'crimes_by_area_month', 'not_null', 'month', (SELECT count(*) FROM crimes_by_area_month WHERE month IS NULL)
  UNION ALL SELECT 'area_month_vs_prior_year', 'unique_combination', 'lsoa_code,month',
         (SELECT count(*) FROM (SELECT 1 FROM area_month_vs_prior_year GROUP BY lsoa_code, month HAVING count(*) > 1))
  UNION ALL SELECT 'area_month_vs_prior_year', 'not_null', 'month', (SELECT count(*) FROM area_month_vs_prior_year WHERE month IS NULL)
  UNION ALL SELECT 'area_ytd_vs_prior_year', 'unique_combination', 'lsoa_code',
         (SELECT count(*) FROM (SELECT 1 FROM area_ytd_vs_prior_year GROUP BY lsoa_code HAVING count(*) > 1))
  UNION ALL SELECT 'area_ytd_vs_prior_year', 'not_null', 'lsoa_code', (SELECT count(*) FROM area_ytd_vs_prior_year WHERE lsoa_code IS NULL)
  UNION ALL SELECT 'area_ytd_vs_prior_year', 'not_null', 'longitude', (SELECT count(*) FROM area_ytd_vs_prior_year WHERE longitude IS NULL)
  UNION ALL SELECT 'area_ytd_vs_prior_year', 'not_null', 'latitude', (SELECT count(*) FROM area_ytd_vs_prior_year WHERE latitude IS NULL)
)
SELECT model, check_name, columns, failures, failures = 0 AS passed FROM r
