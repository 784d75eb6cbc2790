-- Every station-day flagged against the national Tukey fences of temp_mean.
WITH q AS (SELECT QUANTILE_CONT(CAST(temp_mean AS DOUBLE), 0.25) AS q1, QUANTILE_CONT(CAST(temp_mean AS DOUBLE), 0.75) AS q3
           FROM observations WHERE temp_mean IS NOT NULL),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT station_id, date, CAST(temp_mean AS DOUBLE) AS value,
       COALESCE(CAST(temp_mean AS DOUBLE) < f.lower OR CAST(temp_mean AS DOUBLE) > f.upper, false) AS is_outlier
FROM observations, f
