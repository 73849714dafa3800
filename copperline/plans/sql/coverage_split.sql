SELECT category, count(*) AS crimes, count(*) / (SELECT count(*) FROM fct_crimes)::DOUBLE AS share
FROM (SELECT CASE WHEN falls_within = 'Northern Loughland Police Service' THEN 'Northern Ireland (no LSOA geography)'
                  WHEN lsoa_code IS NULL THEN 'Missing LSOA code' ELSE 'Mapped' END AS category FROM fct_crimes)
GROUP BY category
