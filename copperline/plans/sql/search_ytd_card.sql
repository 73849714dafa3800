WITH b AS (SELECT max(month) AS l FROM fct_stop_and_search),
p AS (SELECT date_trunc('year', l)::DATE AS s, l FROM b),
c AS (SELECT count(*) FILTER (WHERE month BETWEEN p.s AND p.l) AS cy,
             count(*) FILTER (WHERE month BETWEEN p.s - INTERVAL 12 MONTH AND p.l - INTERVAL 12 MONTH) AS ly
      FROM fct_stop_and_search, p)
SELECT p.s AS period_start, p.l AS period_end, cy, ly, cy - ly AS change,
       CASE WHEN ly = 0 THEN NULL ELSE sign((cy - ly) * ly) * ((2 * abs(cy - ly) * 10000 + abs(ly)) // (2 * abs(ly))) / 10000.0 END AS change_pct
FROM p, c
