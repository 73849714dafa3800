WITH p AS (SELECT date_trunc('year', max(month))::DATE AS s, max(month) AS l FROM crimes_by_area_force_month_type),
f AS (SELECT falls_within,
             CAST(coalesce(sum(crimes) FILTER (WHERE month BETWEEN p.s AND p.l), 0) AS BIGINT) AS cy,
             CAST(coalesce(sum(crimes) FILTER (WHERE month BETWEEN p.s - INTERVAL 12 MONTH AND p.l - INTERVAL 12 MONTH), 0) AS BIGINT) AS ly,
             count(*) FILTER (WHERE month BETWEEN p.s AND p.l OR month BETWEEN p.s - INTERVAL 12 MONTH AND p.l - INTERVAL 12 MONTH) AS n
      FROM crimes_by_area_force_month_type, p GROUP BY falls_within)
SELECT falls_within, cy, ly, cy - ly AS change,
       CASE WHEN ly = 0 THEN NULL ELSE sign((cy - ly) * ly) * ((2 * abs(cy - ly) * 10000 + abs(ly)) // (2 * abs(ly))) / 10000.0 END AS change_pct
FROM f WHERE n > 0
