-- Histogram of temp_mean in 29 shared bins with normal and outlier counts.
WITH v AS (SELECT CAST(temp_mean AS DOUBLE) AS x FROM observations WHERE temp_mean IS NOT NULL),
q AS (SELECT MIN(x) AS lo, MAX(x) AS hi, QUANTILE_CONT(x, 0.25) AS q1, QUANTILE_CONT(x, 0.75) AS q3 FROM v),
s AS (SELECT lo, hi, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
             list_transform(range(0, 29), lambda i: lo + i * ((hi - lo) / 29)) AS edges FROM q WHERE lo IS NOT NULL),
b AS (SELECT len(list_filter(s.edges, lambda e: e <= x)) AS bin, (x < lower OR x > upper) AS o FROM v, s),
c AS (SELECT bin, COUNT(*) FILTER (WHERE NOT o) AS normal, COUNT(*) FILTER (WHERE o) AS outliers FROM b GROUP BY bin),
g AS (SELECT CAST(unnest(range(1, 30)) AS INTEGER) AS bin FROM s)
SELECT g.bin, s.edges[g.bin] AS "left", CASE WHEN g.bin = 29 THEN s.hi ELSE s.edges[g.bin + 1] END AS "right",
       COALESCE(c.normal, 0) AS normal, COALESCE(c.outliers, 0) AS outliers
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
