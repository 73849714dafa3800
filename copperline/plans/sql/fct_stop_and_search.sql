SELECT id, CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month,
       CAST(timezone('UTC', strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AS DATE) AS search_date,
       strftime(timezone('UTC', strptime(date, '%Y-%m-%dT%H:%M:%S%z')), '%H:%M:%S') AS search_time,
       type,
       CASE WHEN lower(trim(part_of_policing_operation)) IN ('true','t','yes','y','on','1') THEN true
            WHEN lower(trim(part_of_policing_operation)) IN ('false','f','no','n','off','0') THEN false END AS part_of_policing_operation,
       longitude, latitude, gender, age_range, self_defined_ethnicity, officer_defined_ethnicity, legislation,
       object_of_search, outcome,
       CASE WHEN lower(trim(outcome_linked_to_object_of_search)) IN ('true','t','yes','y','on','1') THEN true
            WHEN lower(trim(outcome_linked_to_object_of_search)) IN ('false','f','no','n','off','0') THEN false END AS outcome_linked_to_object_of_search,
       CASE WHEN lower(trim(removal_of_more_than_outer_clothing)) IN ('true','t','yes','y','on','1') THEN true
            WHEN lower(trim(removal_of_more_than_outer_clothing)) IN ('false','f','no','n','off','0') THEN false END AS removal_of_more_than_outer_clothing
FROM raw_searches
