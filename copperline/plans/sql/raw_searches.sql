SELECT k.file_no * 4294967296 + r.line_no AS id, k.source_month, k.source_month AS month,
       nullif(type, '') AS type, nullif(date, '') AS date,
       nullif(part_of_policing_operation, '') AS part_of_policing_operation,
       nullif(policing_operation, '') AS policing_operation,
       TRY_CAST(nullif(latitude, '') AS DECIMAL(9,6)) AS latitude, TRY_CAST(nullif(longitude, '') AS DECIMAL(9,6)) AS longitude,
       nullif(gender, '') AS gender, nullif(age_range, '') AS age_range,
       nullif(self_defined_ethnicity, '') AS self_defined_ethnicity,
       nullif(officer_defined_ethnicity, '') AS officer_defined_ethnicity,
       nullif(legislation, '') AS legislation, nullif(object_of_search, '') AS object_of_search,
       nullif(outcome, '') AS outcome,
       nullif(outcome_linked_to_object_of_search, '') AS outcome_linked_to_object_of_search,
       nullif(removal_of_more_than_outer_clothing, '') AS removal_of_more_than_outer_clothing
FROM search_rows r JOIN kept_files k ON k.file_id = r.file_id AND k.dataset = 'stop_and_search'
