-- Per province, 2024 daily means of temp_mean flagged by z-score within the province.
WITH d AS (SELECT province_code, date, CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean FROM observations
           WHERE temp_mean IS NOT NULL AND province_code IS NOT NULL AND year(date) = 2024 GROUP BY province_code, date),
s AS (SELECT province_code, AVG(mean) AS m, STDDEV_POP(mean) AS s FROM d GROUP BY province_code)
SELECT province_code, date, mean, CASE WHEN s <> 0 THEN (mean - m) / s END AS z,
       CASE WHEN s <> 0 THEN ABS((mean - m) / s) > 3 END AS is_outlier
FROM d JOIN s USING (province_code)
