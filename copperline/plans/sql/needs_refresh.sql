SELECT (SELECT max(snapshot) FROM archive_files) AS publication_date, d AS last_success_date,
       d IS NULL OR d <> (SELECT max(snapshot) FROM archive_files) AS needs_refresh
FROM (SELECT CAST(timezone('UTC', (SELECT crime_last_updated FROM run_log WHERE status = 'success' ORDER BY id DESC LIMIT 1)) AS DATE) AS d)
