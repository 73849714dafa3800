SELECT source_month, month, falls_within, count(*) AS rows FROM raw_crimes WHERE month <> source_month GROUP BY ALL
