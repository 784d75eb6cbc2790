-- National daily mean, median, min and max of temp_mean.
SELECT date, CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean,
       MEDIAN(CAST(temp_mean AS DOUBLE)) AS median,
       MIN(CAST(temp_mean AS DOUBLE)) AS min, MAX(CAST(temp_mean AS DOUBLE)) AS max,
       COUNT(temp_mean) AS stations
FROM observations WHERE temp_mean IS NOT NULL GROUP BY date
