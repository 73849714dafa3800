WITH failed AS (SELECT model, count(*) FILTER (WHERE NOT passed) AS n FROM mart_checks GROUP BY model),
fl AS (SELECT
  coalesce((SELECT n FROM failed WHERE model = 'fct_crimes'), 0) AS f_fct,
  coalesce((SELECT n FROM failed WHERE model = 'crimes_by_area_force_month_type'), 0) AS f_a,
  coalesce((SELECT n FROM failed WHERE model = 'crimes_by_month_type'), 0) AS f_m,
  coalesce((SELECT n FROM failed WHERE model = 'crimes_by_area_month'), 0) AS f_am,
  coalesce((SELECT n FROM failed WHERE model = 'area_month_vs_prior_year'), 0) AS f_p,
  coalesce((SELECT n FROM failed WHERE model = 'area_ytd_vs_prior_year'), 0) AS f_y),
ok AS (SELECT *, f_fct = 0 AS h_fct, f_fct = 0 AND f_a = 0 AS h_a, f_fct = 0 AND f_a = 0 AND f_m = 0 AS h_m,
              f_fct = 0 AND f_am = 0 AS h_am, f_fct = 0 AND f_am = 0 AND f_p = 0 AS h_p FROM fl),
models AS (
  SELECT 'fct_crimes' AS model, true AS built, (SELECT count(*) FROM fct_crimes) AS rows, f_fct AS failed FROM ok
  UNION ALL SELECT 'fct_outcomes', true, (SELECT count(*) FROM fct_outcomes_typed), 0 FROM ok
  UNION ALL SELECT 'fct_stop_and_search', true, (SELECT count(*) FROM fct_stop_and_search), 0 FROM ok
  UNION ALL SELECT 'crimes_by_area_force_month_type', h_fct, (SELECT count(*) FROM crimes_by_area_force_month_type), f_a FROM ok
  UNION ALL SELECT 'crimes_by_month_type', h_a, (SELECT count(*) FROM crimes_by_month_type), f_m FROM ok
  UNION ALL SELECT 'force_share_by_month_type', h_a AND h_m, (SELECT count(*) FROM force_share_by_month_type), 0 FROM ok
  UNION ALL SELECT 'crimes_by_area_month', h_fct, (SELECT count(*) FROM crimes_by_area_month), f_am FROM ok
  UNION ALL SELECT 'area_month_vs_prior_year', h_am, (SELECT count(*) FROM area_month_vs_prior_year), f_p FROM ok
  UNION ALL SELECT 'area_ytd_vs_prior_year', h_p, (SELECT count(*) FROM area_ytd_vs_prior_year), f_y FROM ok)
SELECT model, CASE WHEN built THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN built THEN rows END AS rows, CASE WHEN built THEN failed END AS failed_checks
FROM models
