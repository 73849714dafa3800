SELECT falls_within, month, count(*) AS outcome_rows, count(*) FILTER (WHERE crime_id IS NULL) AS null_id_rows,
       count(*) FILTER (WHERE orphan) AS orphan_rows, count(DISTINCT CASE WHEN orphan THEN crime_id END) AS orphan_ids
FROM (SELECT o.*, o.crime_id IS NOT NULL AND o.crime_id NOT IN (SELECT crime_id FROM fct_crimes WHERE crime_id IS NOT NULL) AS orphan
      FROM fct_outcomes_typed o)
GROUP BY falls_within, month
