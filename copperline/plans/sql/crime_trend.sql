WITH f AS (SELECT falls_within, month, CAST(sum(crimes) AS BIGINT) AS crimes FROM crimes_by_area_force_month_type GROUP BY ALL),
x AS (SELECT *, CAST((year(month) - year((SELECT min(month) FROM crimes_by_area_force_month_type))) * 12
                     + month(month) - month((SELECT min(month) FROM crimes_by_area_force_month_type)) AS DOUBLE) AS x FROM f),
fit AS (SELECT falls_within, count(*) AS n, regr_slope(crimes, x) AS b, regr_intercept(crimes, x) AS a FROM x GROUP BY falls_within)
SELECT x.falls_within, x.month, x.crimes,
       CASE WHEN fit.n >= 2 THEN fit.b END AS slope,
       CASE WHEN fit.n >= 2 THEN fit.a + fit.b * x.x END AS trend
FROM x JOIN fit ON fit.falls_within IS NOT DISTINCT FROM x.falls_within
