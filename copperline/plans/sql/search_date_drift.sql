SELECT month, count(*) AS searches, count(search_date) AS dated,
       count(*) FILTER (WHERE search_date < month) AS before_month,
       count(*) FILTER (WHERE search_date >= month + INTERVAL 1 MONTH) AS after_month
FROM fct_stop_and_search GROUP BY month
