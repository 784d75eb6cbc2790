-- Descriptive statistics of temp_mean per calendar month and year.
WITH v AS (SELECT CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year, temp_mean,
                  CAST(temp_mean AS DOUBLE) AS x
           FROM observations WHERE temp_mean IS NOT NULL),
g AS (SELECT month, year, COUNT(x) AS n, CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean, CASE WHEN COUNT(temp_mean) > 1 THEN sqrt(CAST(CAST(COUNT(temp_mean) AS HUGEINT) * SUM(CAST(temp_mean * 10 AS HUGEINT) * CAST(temp_mean * 10 AS HUGEINT)) - SUM(CAST(temp_mean * 10 AS HUGEINT)) * SUM(CAST(temp_mean * 10 AS HUGEINT)) AS DOUBLE) / (CAST(COUNT(temp_mean) AS DOUBLE) * (CAST(COUNT(temp_mean) AS DOUBLE) - 1.0)) / 100.0) END AS std, MIN(x) AS min, MAX(x) AS max, list_sort(list(x)) AS xs FROM v GROUP BY month, year)
SELECT month, year, n AS count, mean, std, min, CASE WHEN ceil(((n - 1) * 0.25)) = floor(((n - 1) * 0.25)) THEN xs[CAST(floor(((n - 1) * 0.25)) AS BIGINT) + 1] ELSE (ceil(((n - 1) * 0.25)) - ((n - 1) * 0.25)) * xs[CAST(floor(((n - 1) * 0.25)) AS BIGINT) + 1] + (((n - 1) * 0.25) - floor(((n - 1) * 0.25))) * xs[CAST(ceil(((n - 1) * 0.25)) AS BIGINT) + 1] END AS q25, CASE WHEN ceil(((n - 1) * 0.5)) = floor(((n - 1) * 0.5)) THEN xs[CAST(floor(((n - 1) * 0.5)) AS BIGINT) + 1] ELSE (ceil(((n - 1) * 0.5)) - ((n - 1) * 0.5)) * xs[CAST(floor(((n - 1) * 0.5)) AS BIGINT) + 1] + (((n - 1) * 0.5) - floor(((n - 1) * 0.5))) * xs[CAST(ceil(((n - 1) * 0.5)) AS BIGINT) + 1] END AS median, CASE WHEN ceil(((n - 1) * 0.75)) = floor(((n - 1) * 0.75)) THEN xs[CAST(floor(((n - 1) * 0.75)) AS BIGINT) + 1] ELSE (ceil(((n - 1) * 0.75)) - ((n - 1) * 0.75)) * xs[CAST(floor(((n - 1) * 0.75)) AS BIGINT) + 1] + (((n - 1) * 0.75) - floor(((n - 1) * 0.75))) * xs[CAST(ceil(((n - 1) * 0.75)) AS BIGINT) + 1] END AS q75, max FROM g
