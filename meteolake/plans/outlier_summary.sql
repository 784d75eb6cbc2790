-- National normal and outlier counts of temp_mean against the Tukey fences.
WITH q AS (SELECT QUANTILE_CONT(CAST(temp_mean AS DOUBLE), 0.25) AS q1, QUANTILE_CONT(CAST(temp_mean AS DOUBLE), 0.75) AS q3
           FROM observations WHERE temp_mean IS NOT NULL),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
c AS (SELECT COUNT(*) FILTER (WHERE NOT (x < lower OR x > upper)) AS normal,
             COUNT(*) FILTER (WHERE x < lower OR x > upper) AS outliers
      FROM (SELECT CAST(temp_mean AS DOUBLE) AS x FROM observations WHERE temp_mean IS NOT NULL), f)
SELECT normal, outliers, CASE WHEN normal + outliers > 0 THEN 100.0 * outliers / (normal + outliers) END AS pct FROM c
