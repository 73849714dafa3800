SELECT year, month_no, searches, CAST(sum(searches) OVER (PARTITION BY year ORDER BY month_no) AS BIGINT) AS cumulative
FROM (SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_no, count(*) AS searches
      FROM fct_stop_and_search GROUP BY ALL)
