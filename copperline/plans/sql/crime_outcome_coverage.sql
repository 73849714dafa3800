SELECT falls_within, month, count(*) AS crime_ids,
       count(*) FILTER (WHERE crime_id IN (SELECT crime_id FROM fct_outcomes_typed WHERE crime_id IS NOT NULL)) AS with_outcome,
       CASE WHEN count(*) FILTER (WHERE crime_id IN (SELECT crime_id FROM fct_outcomes_typed WHERE crime_id IS NOT NULL)) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE crime_id IN (SELECT crime_id FROM fct_outcomes_typed WHERE crime_id IS NOT NULL)) / count(*)::DOUBLE END AS share
FROM (SELECT DISTINCT falls_within, month, crime_id FROM fct_crimes WHERE crime_id IS NOT NULL)
GROUP BY falls_within, month
