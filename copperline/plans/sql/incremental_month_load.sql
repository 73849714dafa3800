-- The streamed load ends as the batch load leaves the raw crimes, without id and load time.
SELECT source_month, crime_id, month, reported_by, falls_within, longitude, latitude, location,
  lsoa_code, lsoa_name, crime_type, last_outcome_category, context
FROM raw_crimes
