SELECT m.force_slug, s.source_month, count(*) AS searches, count(*) FILTER (WHERE strpos(s.type, 'Person') > 0) AS person_searches,
       count(*) FILTER (WHERE s.outcome = 'Arrest') AS arrests
FROM raw_searches s LEFT JOIN kept_files k ON k.file_no = s.id >> 32 LEFT JOIN members m ON m.file_id = k.file_id
GROUP BY ALL
