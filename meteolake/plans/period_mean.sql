-- Mean temp_mean per province for July 2024.
SELECT province_code, CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS value, COUNT(*) AS n_rows
FROM observations
WHERE date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31' AND province_code IS NOT NULL
GROUP BY province_code
