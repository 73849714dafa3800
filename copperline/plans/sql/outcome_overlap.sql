WITH keys AS (SELECT DISTINCT falls_within, month FROM fct_crimes UNION SELECT DISTINCT falls_within, month FROM fct_outcomes_typed)
SELECT k.falls_within, k.month,
  (SELECT count(*) FROM fct_crimes c WHERE c.falls_within IS NOT DISTINCT FROM k.falls_within AND c.month IS NOT DISTINCT FROM k.month) AS street_rows,
  (SELECT count(*) FROM fct_outcomes_typed o WHERE o.falls_within IS NOT DISTINCT FROM k.falls_within AND o.month IS NOT DISTINCT FROM k.month) AS outcome_rows,
  (SELECT count(DISTINCT o.crime_id) FROM fct_outcomes_typed o WHERE o.falls_within IS NOT DISTINCT FROM k.falls_within AND o.month IS NOT DISTINCT FROM k.month) AS outcome_ids,
  (SELECT count(DISTINCT o.crime_id) FROM fct_outcomes_typed o WHERE o.falls_within IS NOT DISTINCT FROM k.falls_within AND o.month IS NOT DISTINCT FROM k.month
     AND EXISTS (SELECT 1 FROM fct_crimes c WHERE c.crime_id = o.crime_id AND c.falls_within IS NOT DISTINCT FROM o.falls_within AND c.month IS NOT DISTINCT FROM o.month)) AS ids_in_street
FROM keys k
