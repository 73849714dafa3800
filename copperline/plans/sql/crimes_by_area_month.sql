-- Exact mean to 4 decimals, half away from zero, in integer arithmetic on micro-degrees.
SELECT count(crime_id) AS crimes, lsoa_code, month,
       CASE WHEN count(longitude) = 0 THEN NULL ELSE
         sign(sum(CAST(longitude * 1000000 AS BIGINT))) *
         ((2 * abs(sum(CAST(longitude * 1000000 AS HUGEINT))) + 100 * count(longitude)) // (200 * count(longitude))) / 10000.0 END AS longitude,
       CASE WHEN count(latitude) = 0 THEN NULL ELSE
         sign(sum(CAST(latitude * 1000000 AS BIGINT))) *
         ((2 * abs(sum(CAST(latitude * 1000000 AS HUGEINT))) + 100 * count(latitude)) // (200 * count(latitude))) / 10000.0 END AS latitude
FROM fct_crimes GROUP BY lsoa_code, month
