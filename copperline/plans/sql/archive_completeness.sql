WITH lines AS (SELECT file_id, count(*) AS n FROM street_rows GROUP BY file_id
               UNION ALL SELECT file_id, count(*) FROM outcome_rows GROUP BY file_id
               UNION ALL SELECT file_id, count(*) FROM search_rows GROUP BY file_id)
SELECT m.snapshot, m.source_month, m.force_slug,
       count(*) FILTER (WHERE dataset = 'street') AS street_files,
       count(*) FILTER (WHERE dataset = 'outcomes') AS outcomes_files,
       count(*) FILTER (WHERE dataset = 'stop_and_search') AS search_files,
       CAST(coalesce(sum(l.n) FILTER (WHERE dataset = 'street'), 0) AS BIGINT) AS street_lines,
       CAST(coalesce(sum(l.n) FILTER (WHERE dataset = 'outcomes'), 0) AS BIGINT) AS outcome_lines,
       CAST(coalesce(sum(l.n) FILTER (WHERE dataset = 'stop_and_search'), 0) AS BIGINT) AS search_lines
FROM members m LEFT JOIN lines l USING (file_id)
WHERE m.force_slug IS NOT NULL GROUP BY ALL
