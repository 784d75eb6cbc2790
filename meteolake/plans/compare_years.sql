-- National daily series of 2023 and 2024 with their shared extremes.
WITH d AS (
  SELECT CAST(year(date) AS INTEGER) AS year, date,
         CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean,
         MEDIAN(CAST(temp_mean AS DOUBLE)) AS median,
         MIN(CAST(temp_mean AS DOUBLE)) AS min, MAX(CAST(temp_mean AS DOUBLE)) AS max
  FROM observations WHERE temp_mean IS NOT NULL AND year(date) IN (2023, 2024) GROUP BY date)
SELECT year, date, mean, median, min, max, (SELECT MIN(min) FROM d) AS low, (SELECT MAX(max) FROM d) AS high FROM d
