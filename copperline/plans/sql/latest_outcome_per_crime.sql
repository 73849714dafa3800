SELECT o.crime_id, count(*) AS updates, min(o.month) AS first_month, max(o.month) AS latest_month,
       (SELECT list_sort(list(DISTINCT x.outcome_type) FILTER (WHERE x.outcome_type IS NOT NULL)) FROM fct_outcomes_typed x
        WHERE x.crime_id = o.crime_id AND x.month = max(o.month)) AS latest_types
FROM fct_outcomes_typed o WHERE o.crime_id IS NOT NULL GROUP BY o.crime_id
