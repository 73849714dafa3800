WITH kept AS (SELECT source_month, max(snapshot) AS from_snapshot FROM verdicts WHERE ok GROUP BY source_month),
s AS (SELECT source_month, count(*) AS n FROM raw_crimes GROUP BY source_month),
o AS (SELECT source_month, count(*) AS n FROM raw_outcomes GROUP BY source_month),
q AS (SELECT source_month, count(*) AS n FROM raw_searches GROUP BY source_month)
SELECT kept.source_month, kept.from_snapshot, coalesce(s.n, 0) AS street_rows, coalesce(o.n, 0) AS outcome_rows,
       coalesce(q.n, 0) AS search_rows
FROM kept LEFT JOIN s USING (source_month) LEFT JOIN o USING (source_month) LEFT JOIN q USING (source_month)
WHERE coalesce(s.n, 0) + coalesce(o.n, 0) + coalesce(q.n, 0) > 0
