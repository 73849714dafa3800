SELECT k.file_no * 4294967296 + r.line_no AS id, k.source_month,
       nullif(crime_id, '') AS crime_id, nullif(month, '') AS month, nullif(reported_by, '') AS reported_by,
       nullif(falls_within, '') AS falls_within,
       TRY_CAST(nullif(longitude, '') AS DECIMAL(9,6)) AS longitude, TRY_CAST(nullif(latitude, '') AS DECIMAL(9,6)) AS latitude,
       nullif(location, '') AS location, nullif(lsoa_code, '') AS lsoa_code, nullif(lsoa_name, '') AS lsoa_name,
       nullif(crime_type, '') AS crime_type, nullif(last_outcome_category, '') AS last_outcome_category,
       nullif(context, '') AS context
FROM street_rows r JOIN kept_files k ON k.file_id = r.file_id AND k.dataset = 'street'
