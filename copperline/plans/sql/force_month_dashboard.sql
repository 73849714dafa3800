WITH f AS (SELECT falls_within, month, CAST(sum(crimes) AS BIGINT) AS crimes FROM crimes_by_area_force_month_type GROUP BY ALL)
SELECT c.falls_within, c.month, c.crimes, p.crimes AS ly_crimes, c.crimes - p.crimes AS change,
       CASE WHEN p.crimes IS NULL OR p.crimes = 0 THEN NULL ELSE sign((c.crimes - p.crimes) * p.crimes) * ((2 * abs(c.crimes - p.crimes) * 10000 + abs(p.crimes)) // (2 * abs(p.crimes))) / 10000.0 END AS change_pct,
       CASE WHEN c.crimes = 0 OR sum(c.crimes) OVER (PARTITION BY c.month) = 0 THEN 0.0 ELSE c.crimes / sum(c.crimes) OVER (PARTITION BY c.month) END AS national_share
FROM f c LEFT JOIN f p ON p.falls_within IS NOT DISTINCT FROM c.falls_within AND p.month = c.month - INTERVAL 12 MONTH
