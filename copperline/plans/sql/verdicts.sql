-- Per snapshot and window month: bad files, bad lines and the reasons.
SELECT w.snapshot, w.source_month,
       coalesce(f.bad_files, 0) = 0 AND coalesce(l.bad_lines, 0) = 0 AS ok,
       coalesce(f.bad_files, 0)::BIGINT AS bad_files,
       coalesce(l.bad_lines, 0)::BIGINT AS bad_lines,
       list_sort(list_distinct(coalesce(l.rules, []::VARCHAR[])
                 || CASE WHEN coalesce(f.bad_files, 0) > 0 THEN ['missing_header_name'] ELSE []::VARCHAR[] END)) AS reasons
FROM folder_months w
LEFT JOIN (
  SELECT m.snapshot, m.source_month, count(*) AS bad_files
  FROM header_problems h JOIN members m USING (file_id)
  WHERE len(h.missing) > 0 GROUP BY ALL
) f ON f.snapshot = w.snapshot AND f.source_month = w.source_month
LEFT JOIN (
  SELECT m.snapshot, m.source_month, count(DISTINCT (v.dataset, v.file_id, v.line_no)) AS bad_lines,
         list(DISTINCT v.rule) AS rules
  FROM line_violations v JOIN members m USING (file_id) GROUP BY ALL
) l ON l.snapshot = w.snapshot AND l.source_month = w.source_month
WHERE w.in_window
