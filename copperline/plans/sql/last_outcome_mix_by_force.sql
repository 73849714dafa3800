SELECT falls_within, last_outcome_category, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY falls_within) AS share
FROM fct_crimes GROUP BY falls_within, last_outcome_category
