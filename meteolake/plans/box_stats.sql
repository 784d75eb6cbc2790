-- National box-plot numbers of temp_mean (k = 1.5).
WITH v AS (SELECT CAST(temp_mean AS DOUBLE) AS x FROM observations WHERE temp_mean IS NOT NULL),
q AS (SELECT COUNT(*) AS count, QUANTILE_CONT(x, 0.25) AS q1, QUANTILE_CONT(x, 0.5) AS median, QUANTILE_CONT(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT count, q1, median, q3, LEAST(MIN(x) FILTER (WHERE x >= lower), q1) AS lower_whisker, GREATEST(MAX(x) FILTER (WHERE x <= upper), q3) AS upper_whisker, COUNT(*) FILTER (WHERE x < lower OR x > upper) AS fliers FROM v, f GROUP BY count, q1, median, q3, lower, upper
