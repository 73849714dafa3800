-- One row per data line and broken column rule; '' counts as NULL.
WITH lines AS (
  SELECT file_id, line_no, 'street' AS dataset, nullif(month, '') AS month, nullif(reported_by, '') AS reported_by,
         nullif(falls_within, '') AS falls_within, nullif(crime_type, '') AS crime_type,
         nullif(longitude, '') AS longitude, nullif(latitude, '') AS latitude FROM street_rows
  UNION ALL
  SELECT file_id, line_no, 'outcomes', nullif(month, ''), nullif(reported_by, ''), nullif(falls_within, ''), 'n/a',
         nullif(longitude, ''), nullif(latitude, '') FROM outcome_rows
  UNION ALL
  SELECT file_id, line_no, 'stop_and_search', 'n/a', 'n/a', 'n/a', 'n/a',
         nullif(longitude, ''), nullif(latitude, '') FROM search_rows
)
SELECT file_id, line_no, dataset, 'null_month' AS rule, NULL::VARCHAR AS value FROM lines WHERE month IS NULL
UNION ALL SELECT file_id, line_no, dataset, 'null_reported_by', NULL FROM lines WHERE reported_by IS NULL
UNION ALL SELECT file_id, line_no, dataset, 'null_falls_within', NULL FROM lines WHERE falls_within IS NULL
UNION ALL SELECT file_id, line_no, dataset, 'null_crime_type', NULL FROM lines WHERE crime_type IS NULL
UNION ALL SELECT file_id, line_no, dataset, 'bad_longitude', longitude FROM lines
          WHERE longitude IS NOT NULL AND NOT regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT file_id, line_no, dataset, 'bad_latitude', latitude FROM lines
          WHERE latitude IS NOT NULL AND NOT regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?')
