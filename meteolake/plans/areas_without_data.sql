-- Map features without a mean temperature on 2024-01-15.
SELECT CAST(b.province_code AS SMALLINT) AS province_code, b.name FROM boundaries b WHERE CAST(b.province_code AS SMALLINT) NOT IN (SELECT province_code FROM (SELECT CAST(p.code AS SMALLINT) AS province_code, p.province, CAST(SUM(o.temp_mean) AS DOUBLE) / COUNT(o.temp_mean) AS value FROM observations o JOIN (SELECT CAST(province_code AS INTEGER) AS code, province FROM provinces) p ON o.province_code = p.code WHERE o.date = DATE '2024-01-15' GROUP BY p.code, p.province) WHERE value IS NOT NULL)
