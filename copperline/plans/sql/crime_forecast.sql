WITH f AS (SELECT falls_within, month, CAST(sum(crimes) AS BIGINT) AS crimes FROM crimes_by_area_force_month_type GROUP BY ALL),
bounds AS (SELECT min(month) AS first_month, max(month) AS last_month FROM crimes_by_area_force_month_type),
x AS (SELECT f.*, CAST((year(month) - year(first_month)) * 12 + month(month) - month(first_month) AS DOUBLE) AS x FROM f, bounds),
fit AS (SELECT falls_within, count(*) AS n, avg(x) AS xbar, regr_sxx(crimes, x) AS sxx, regr_syy(crimes, x) AS syy,
               regr_sxy(crimes, x) AS sxy, regr_slope(crimes, x) AS slope, regr_intercept(crimes, x) AS intercept
        FROM x GROUP BY falls_within),
steps AS (SELECT fit.*, s.step,
                 CAST((year(last_month) - year(first_month)) * 12 + month(last_month) - month(first_month) + s.step AS DOUBLE) AS xx,
                 CAST(last_month + to_months(CAST(s.step AS INTEGER)) AS DATE) AS month
          FROM fit, bounds, (SELECT range AS step FROM range(1, 7)) s),
band AS (SELECT *, CASE WHEN n >= 2 THEN intercept + slope * xx END AS forecast,
                CASE WHEN n >= 3 THEN 1.96 * sqrt(greatest(0.0, (syy - sxy * sxy / sxx) / (n - 2)))
                                      * sqrt(1 + 1.0 / n + (xx - xbar) * (xx - xbar) / sxx) END AS half
         FROM steps)
SELECT falls_within, month, forecast, forecast - half AS lower, forecast + half AS upper FROM band
