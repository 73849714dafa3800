SELECT c.month, c.crime_type, c.crimes, p.crimes AS ly_crimes, c.crimes - p.crimes AS change,
       CASE WHEN p.crimes IS NULL OR p.crimes = 0 THEN NULL ELSE sign((c.crimes - p.crimes) * p.crimes) * ((2 * abs(c.crimes - p.crimes) * 10000 + abs(p.crimes)) // (2 * abs(p.crimes))) / 10000.0 END AS change_pct
FROM crimes_by_month_type c LEFT JOIN crimes_by_month_type p ON p.crime_type IS NOT DISTINCT FROM c.crime_type AND p.month = c.month - INTERVAL 12 MONTH
