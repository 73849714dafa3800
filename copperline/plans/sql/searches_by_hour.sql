SELECT CAST(h.hour AS INTEGER) AS hour,
       (SELECT count(*) FROM fct_stop_and_search WHERE CAST(substr(search_time, 1, 2) AS INTEGER) = h.hour) AS searches
FROM range(24) h(hour)
