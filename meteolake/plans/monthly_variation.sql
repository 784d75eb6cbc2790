-- Monthly mean of temp_mean in 2023 and 2024 and their difference.
WITH v AS (SELECT CAST(month(date) AS INTEGER) AS month, year(date) AS y, temp_mean FROM observations
           WHERE temp_mean IS NOT NULL AND year(date) IN (2023, 2024)),
m AS (SELECT month,
             CAST(SUM(temp_mean) FILTER (WHERE y = 2023) AS DOUBLE) / COUNT(temp_mean) FILTER (WHERE y = 2023) AS base_mean,
             CAST(SUM(temp_mean) FILTER (WHERE y = 2024) AS DOUBLE) / COUNT(temp_mean) FILTER (WHERE y = 2024) AS year_mean
      FROM v GROUP BY month)
SELECT month, base_mean, year_mean, year_mean - base_mean AS variation FROM m
