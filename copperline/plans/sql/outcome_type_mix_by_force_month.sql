SELECT falls_within, month, outcome_type, count(*) AS outcomes,
       count(*) / sum(count(*)) OVER (PARTITION BY falls_within, month) AS share
FROM fct_outcomes_typed GROUP BY falls_within, month, outcome_type
