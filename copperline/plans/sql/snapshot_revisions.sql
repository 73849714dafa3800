WITH snaps AS (SELECT max(snapshot) AS latest, (SELECT max(snapshot) FROM archive_files WHERE snapshot < (SELECT max(snapshot) FROM archive_files)) AS older FROM archive_files),
months AS (SELECT source_month FROM folder_months, snaps WHERE snapshot IN (snaps.older, snaps.latest)
           GROUP BY source_month HAVING count(DISTINCT snapshot) = 2),
lines AS (SELECT m.source_month, m.snapshot = snaps.latest AS is_latest, nullif(r.falls_within, '') AS falls_within,
                 nullif(r.crime_id, '') AS crime_id, nullif(r.last_outcome_category, '') AS status
          FROM street_rows r JOIN members m ON m.file_id = r.file_id AND m.dataset = 'street'
          JOIN months USING (source_month), snaps
          WHERE m.snapshot IN (snaps.older, snaps.latest)),
ids AS (SELECT source_month, falls_within, crime_id,
               bool_or(NOT is_latest) AS in_older, bool_or(is_latest) AS in_latest,
               list_sort(list(DISTINCT coalesce(status, '<null>')) FILTER (WHERE NOT is_latest)) AS os,
               list_sort(list(DISTINCT coalesce(status, '<null>')) FILTER (WHERE is_latest)) AS ls
        FROM lines WHERE crime_id IS NOT NULL GROUP BY ALL)
SELECT k.source_month, k.falls_within,
       (SELECT count(*) FROM lines l WHERE l.source_month = k.source_month AND l.falls_within IS NOT DISTINCT FROM k.falls_within AND NOT l.is_latest) AS older_lines,
       (SELECT count(*) FROM lines l WHERE l.source_month = k.source_month AND l.falls_within IS NOT DISTINCT FROM k.falls_within AND l.is_latest) AS latest_lines,
       (SELECT count(*) FROM ids i WHERE i.source_month = k.source_month AND i.falls_within IS NOT DISTINCT FROM k.falls_within AND in_older AND NOT in_latest) AS ids_only_older,
       (SELECT count(*) FROM ids i WHERE i.source_month = k.source_month AND i.falls_within IS NOT DISTINCT FROM k.falls_within AND in_latest AND NOT in_older) AS ids_only_latest,
       (SELECT count(*) FROM ids i WHERE i.source_month = k.source_month AND i.falls_within IS NOT DISTINCT FROM k.falls_within AND in_older AND in_latest AND os <> ls) AS ids_status_changed
FROM (SELECT DISTINCT source_month, falls_within FROM lines) k
