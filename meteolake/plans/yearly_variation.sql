-- Change of each yearly statistic of temp_mean against the previous year with data.
WITH v AS (SELECT CAST(year(date) AS INTEGER) AS year, temp_mean, CAST(temp_mean AS DOUBLE) AS x
           FROM observations WHERE temp_mean IS NOT NULL),
y AS (SELECT year, COUNT(x) AS count, CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean, CASE WHEN COUNT(temp_mean) > 1 THEN sqrt(CAST(CAST(COUNT(temp_mean) AS HUGEINT) * SUM(CAST(temp_mean * 10 AS HUGEINT) * CAST(temp_mean * 10 AS HUGEINT)) - SUM(CAST(temp_mean * 10 AS HUGEINT)) * SUM(CAST(temp_mean * 10 AS HUGEINT)) AS DOUBLE) / (CAST(COUNT(temp_mean) AS DOUBLE) * (CAST(COUNT(temp_mean) AS DOUBLE) - 1.0)) / 100.0) END AS std, MIN(x) AS min, QUANTILE_CONT(x, 0.25) AS q25, QUANTILE_CONT(x, 0.5) AS median, QUANTILE_CONT(x, 0.75) AS q75, MAX(x) AS max FROM v GROUP BY year),
l AS (SELECT *, LAG(year) OVER w AS prev_year, LAG(count) OVER w AS p_count, LAG(mean) OVER w AS p_mean,
             LAG(std) OVER w AS p_std, LAG(min) OVER w AS p_min, LAG(q25) OVER w AS p_q25,
             LAG(median) OVER w AS p_median, LAG(q75) OVER w AS p_q75, LAG(max) OVER w AS p_max
      FROM y WINDOW w AS (ORDER BY year))
SELECT year, prev_year, count - p_count AS d_count, mean - p_mean AS d_mean, std - p_std AS d_std,
       min - p_min AS d_min, q25 - p_q25 AS d_q25, median - p_median AS d_median, q75 - p_q75 AS d_q75,
       max - p_max AS d_max
FROM l WHERE prev_year IS NOT NULL
