-- Every map feature with its province's all-dates mean temperature.
SELECT CAST(b.province_code AS SMALLINT) AS province_code, b.name, s.value FROM boundaries b LEFT JOIN (SELECT CAST(p.code AS SMALLINT) AS province_code, p.province, CAST(SUM(o.temp_mean) AS DOUBLE) / COUNT(o.temp_mean) AS value FROM observations o JOIN (SELECT CAST(province_code AS INTEGER) AS code, province FROM provinces) p ON o.province_code = p.code  GROUP BY p.code, p.province) s ON s.province_code = CAST(b.province_code AS SMALLINT)
