SELECT count(crime_id) AS crimes, month, lsoa_code, lsoa_name, falls_within, crime_type
FROM fct_crimes GROUP BY month, lsoa_code, lsoa_name, falls_within, crime_type
