SELECT count(*) AS areas_mapped, count(*) FILTER (WHERE crime_change_pct < 0) AS areas_fewer,
       count(*) FILTER (WHERE crime_change_pct > 0) AS areas_more, max(comparison_period) AS comparison_period
FROM change_map_rows HAVING count(*) > 0
