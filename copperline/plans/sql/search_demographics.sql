SELECT age_range, gender, officer_defined_ethnicity, count(*) AS searches, count(*) FILTER (WHERE outcome = 'Arrest') AS arrests,
       count(*) FILTER (WHERE outcome = 'Arrest') / count(*)::DOUBLE AS arrest_share
FROM fct_stop_and_search GROUP BY ALL
