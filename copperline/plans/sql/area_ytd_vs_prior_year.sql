SELECT lsoa_code, cy_crimes, ly_crimes, cy_crimes - ly_crimes AS crime_change,
       CASE WHEN ly_crimes IS NULL OR ly_crimes = 0 THEN NULL ELSE
         sign((cy_crimes - ly_crimes) * ly_crimes) *
         ((2 * abs(cy_crimes - ly_crimes) * 10000 + abs(ly_crimes)) // (2 * abs(ly_crimes))) / 10000.0 END AS crime_change_pct,
       CASE WHEN nlon = 0 THEN NULL ELSE sign(slon) * ((2 * abs(slon) + nlon) // (2 * nlon)) / 10000.0 END AS longitude,
       CASE WHEN nlat = 0 THEN NULL ELSE sign(slat) * ((2 * abs(slat) + nlat) // (2 * nlat)) / 10000.0 END AS latitude,
       (SELECT strftime(min(month), '%Y-%m') || ' - ' || strftime(max(month), '%Y-%m') || ' vs '
               || strftime(min(month) - INTERVAL 12 MONTH, '%Y-%m') || ' - ' || strftime(max(month) - INTERVAL 12 MONTH, '%Y-%m')
        FROM area_month_vs_prior_year) AS comparison_period
FROM (
  SELECT lsoa_code, CAST(sum(cy_crimes) AS BIGINT) AS cy_crimes, CAST(sum(ly_crimes) AS BIGINT) AS ly_crimes,
         sum(CAST(round(longitude * 10000) AS BIGINT)) AS slon, count(longitude) AS nlon,
         sum(CAST(round(latitude * 10000) AS BIGINT)) AS slat, count(latitude) AS nlat
  FROM area_month_vs_prior_year GROUP BY lsoa_code
)
