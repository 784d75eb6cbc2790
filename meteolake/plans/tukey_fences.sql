-- Quartiles and Tukey fences (k = 1.5) of temp_mean per province.
WITH q AS (SELECT province_code, COUNT(*) AS count,
                  QUANTILE_CONT(CAST(temp_mean AS DOUBLE), 0.25) AS q1,
                  QUANTILE_CONT(CAST(temp_mean AS DOUBLE), 0.75) AS q3
           FROM observations WHERE province_code IS NOT NULL AND temp_mean IS NOT NULL GROUP BY province_code)
SELECT province_code, count, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
