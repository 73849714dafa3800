SELECT legislation, month, count(*) AS searches, count(*) FILTER (WHERE outcome_linked_to_object_of_search) AS linked,
       count(*) FILTER (WHERE outcome_linked_to_object_of_search) / count(*)::DOUBLE AS find_rate
FROM fct_stop_and_search GROUP BY ALL
