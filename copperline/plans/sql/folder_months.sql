-- Every snapshot's folder months, inside or outside its 38-month window.
SELECT snapshot, source_month,
       source_month BETWEEN strftime(date_trunc('month', snapshot) - INTERVAL 37 MONTH, '%Y-%m')
                        AND strftime(date_trunc('month', snapshot), '%Y-%m') AS in_window
FROM (SELECT DISTINCT snapshot, regexp_extract(path, '^([0-9]{4}-[0-9]{2})/', 1) AS source_month FROM archive_files)
WHERE source_month <> ''
