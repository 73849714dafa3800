-- Classified archive members: month-folder data files of a known dataset, with force and header.
SELECT file_id, snapshot, volume, source_month, dataset,
       CASE dataset
         WHEN 'stop_and_search' THEN nullif(regexp_extract(name, '^[0-9]{4}-[0-9]{2}-(.+)-stop-and-search\.csv$', 1), '')
         WHEN 'street' THEN nullif(regexp_extract(name, '^[0-9]{4}-[0-9]{2}-(.+)-street\.csv$', 1), '')
         WHEN 'outcomes' THEN nullif(regexp_extract(name, '^[0-9]{4}-[0-9]{2}-(.+)-outcomes\.csv$', 1), '')
       END AS force_slug,
       size_bytes, header
FROM (
  SELECT *,
         CASE WHEN strpos(name, 'stop-and-search') > 0 THEN 'stop_and_search'
              WHEN strpos(name, 'street') > 0 THEN 'street'
              WHEN strpos(name, 'outcomes') > 0 THEN 'outcomes' END AS dataset
  FROM (
    SELECT file_id, snapshot, volume, size_bytes, header,
           regexp_extract(path, '^([0-9]{4}-[0-9]{2})/([^/]+)$', 1) AS source_month,
           regexp_extract(path, '^([0-9]{4}-[0-9]{2})/([^/]+)$', 2) AS name
    FROM archive_files
  ) WHERE name <> ''
) WHERE dataset IS NOT NULL
