SELECT 1 AS position, 'Neighbourhoods mapped' AS label, format('{:,}', areas_mapped) AS value, 20 AS min_baseline FROM report_headlines
UNION ALL SELECT 2, 'Recorded fewer crimes', format('{:,}', areas_fewer), 20 FROM report_headlines
UNION ALL SELECT 3, 'Recorded more crimes', format('{:,}', areas_more), 20 FROM report_headlines
