-- National daily means of temp_mean flagged by z-score (threshold 3, population deviation).
WITH d AS (SELECT date, CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean FROM observations
           WHERE temp_mean IS NOT NULL GROUP BY date),
s AS (SELECT AVG(mean) AS m, STDDEV_POP(mean) AS s FROM d)
SELECT date, mean, CASE WHEN s <> 0 THEN (mean - m) / s END AS z,
       CASE WHEN s <> 0 THEN ABS((mean - m) / s) > 3 END AS is_outlier
FROM d, s
