SELECT self_group, officer_defined_ethnicity, count(*) AS searches, self_group = officer_defined_ethnicity AS agree
FROM (SELECT CASE WHEN g = 'Other ethnic group' THEN 'Other' ELSE g END AS self_group, officer_defined_ethnicity
      FROM (SELECT CASE WHEN strpos(self_defined_ethnicity, ' - ') > 0 THEN substr(self_defined_ethnicity, 1, strpos(self_defined_ethnicity, ' - ') - 1)
                        ELSE self_defined_ethnicity END AS g, officer_defined_ethnicity
            FROM fct_stop_and_search WHERE self_defined_ethnicity IS NOT NULL AND officer_defined_ethnicity IS NOT NULL))
GROUP BY ALL
