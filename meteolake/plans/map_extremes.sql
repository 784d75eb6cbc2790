-- The provinces with the highest and lowest all-dates mean temperature.
WITH s AS (SELECT CAST(p.code AS SMALLINT) AS province_code, p.province, CAST(SUM(o.temp_mean) AS DOUBLE) / COUNT(o.temp_mean) AS value FROM observations o JOIN (SELECT CAST(province_code AS INTEGER) AS code, province FROM provinces) p ON o.province_code = p.code  GROUP BY p.code, p.province)
(SELECT 'highest' AS extreme, province_code, province, value FROM s WHERE value IS NOT NULL ORDER BY value DESC, province_code LIMIT 1)
UNION ALL
(SELECT 'lowest', province_code, province, value FROM s WHERE value IS NOT NULL ORDER BY value, province_code LIMIT 1)
