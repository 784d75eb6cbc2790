-- Per-province daily series of 2023 and 2024 with each province's shared extremes.
WITH d AS (
  SELECT province_code, CAST(year(date) AS INTEGER) AS year, date,
         CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean,
         MEDIAN(CAST(temp_mean AS DOUBLE)) AS median,
         MIN(CAST(temp_mean AS DOUBLE)) AS min, MAX(CAST(temp_mean AS DOUBLE)) AS max
  FROM observations WHERE temp_mean IS NOT NULL AND province_code IS NOT NULL AND year(date) IN (2023, 2024)
  GROUP BY province_code, date)
SELECT province_code, year, date, mean, median, min, max,
       MIN(min) OVER (PARTITION BY province_code) AS low, MAX(max) OVER (PARTITION BY province_code) AS high
FROM d
