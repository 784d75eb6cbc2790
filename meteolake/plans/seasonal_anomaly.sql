-- Per province, summer 2024 mean temp_mean minus summer 2023.
WITH v AS (SELECT province_code, year(date) AS y, temp_mean FROM observations
           WHERE temp_mean IS NOT NULL AND province_code IS NOT NULL
             AND year(date) IN (2023, 2024) AND month(date) IN (6, 7, 8)),
m AS (SELECT province_code,
             CAST(SUM(temp_mean) FILTER (WHERE y = 2023) AS DOUBLE) / COUNT(temp_mean) FILTER (WHERE y = 2023) AS base_mean,
             CAST(SUM(temp_mean) FILTER (WHERE y = 2024) AS DOUBLE) / COUNT(temp_mean) FILTER (WHERE y = 2024) AS year_mean
      FROM v GROUP BY province_code)
SELECT province_code, base_mean, year_mean, year_mean - base_mean AS anomaly FROM m
WHERE base_mean IS NOT NULL AND year_mean IS NOT NULL
