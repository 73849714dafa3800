WITH f AS (SELECT crime_id, min(month) AS first_month FROM fct_crimes WHERE crime_id IS NOT NULL GROUP BY crime_id),
l AS (SELECT o.falls_within, o.outcome_type,
             CASE WHEN f.first_month IS NOT NULL THEN (year(o.month) - year(f.first_month)) * 12 + month(o.month) - month(f.first_month) END AS lag
      FROM fct_outcomes_typed o LEFT JOIN f ON f.crime_id = o.crime_id)
SELECT falls_within, outcome_type, count(*) AS outcomes, count(lag) AS matched, avg(lag) AS mean_lag, CAST(max(lag) AS INTEGER) AS max_lag
FROM l GROUP BY ALL
