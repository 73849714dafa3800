SELECT falls_within, count(*) AS rows, count(*) FILTER (WHERE reported_by IS DISTINCT FROM falls_within) AS differing,
       count(*) FILTER (WHERE reported_by IS DISTINCT FROM falls_within) / count(*)::DOUBLE AS share
FROM fct_crimes GROUP BY falls_within
