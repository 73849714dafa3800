SELECT lsoa_code, cy_crimes, ly_crimes, crime_change, crime_change_pct,
       CASE WHEN crime_change_pct IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, crime_change_pct)) END AS colour_change,
       longitude, latitude, comparison_period
FROM area_ytd_vs_prior_year WHERE ly_crimes >= 20
