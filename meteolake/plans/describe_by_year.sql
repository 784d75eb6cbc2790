-- Descriptive statistics of temp_mean per year and over all years.
WITH v AS (SELECT CAST(year(date) AS INTEGER) AS year, temp_mean, CAST(temp_mean AS DOUBLE) AS x
           FROM observations WHERE temp_mean IS NOT NULL)
SELECT year, false AS is_total, COUNT(x) AS count, CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean, CASE WHEN COUNT(temp_mean) > 1 THEN sqrt(CAST(CAST(COUNT(temp_mean) AS HUGEINT) * SUM(CAST(temp_mean * 10 AS HUGEINT) * CAST(temp_mean * 10 AS HUGEINT)) - SUM(CAST(temp_mean * 10 AS HUGEINT)) * SUM(CAST(temp_mean * 10 AS HUGEINT)) AS DOUBLE) / (CAST(COUNT(temp_mean) AS DOUBLE) * (CAST(COUNT(temp_mean) AS DOUBLE) - 1.0)) / 100.0) END AS std, MIN(x) AS min, QUANTILE_CONT(x, 0.25) AS q25, QUANTILE_CONT(x, 0.5) AS median, QUANTILE_CONT(x, 0.75) AS q75, MAX(x) AS max FROM v GROUP BY year
UNION ALL
SELECT NULL, true, COUNT(x) AS count, CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean, CASE WHEN COUNT(temp_mean) > 1 THEN sqrt(CAST(CAST(COUNT(temp_mean) AS HUGEINT) * SUM(CAST(temp_mean * 10 AS HUGEINT) * CAST(temp_mean * 10 AS HUGEINT)) - SUM(CAST(temp_mean * 10 AS HUGEINT)) * SUM(CAST(temp_mean * 10 AS HUGEINT)) AS DOUBLE) / (CAST(COUNT(temp_mean) AS DOUBLE) * (CAST(COUNT(temp_mean) AS DOUBLE) - 1.0)) / 100.0) END AS std, MIN(x) AS min, QUANTILE_CONT(x, 0.25) AS q25, QUANTILE_CONT(x, 0.5) AS median, QUANTILE_CONT(x, 0.75) AS q75, MAX(x) AS max FROM v
