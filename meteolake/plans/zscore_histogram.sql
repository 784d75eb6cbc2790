-- Histogram of national daily z-scores per class, 30 bins over each class's own range.
WITH d AS (SELECT date, CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean FROM observations
           WHERE temp_mean IS NOT NULL GROUP BY date),
s AS (SELECT AVG(mean) AS m, STDDEV_POP(mean) AS s FROM d),
z AS (SELECT (mean - m) / s AS z FROM d, s WHERE s <> 0),
c AS (SELECT CASE WHEN ABS(z) > 3 THEN 'outlier' ELSE 'normal' END AS class, z FROM z),
r AS (SELECT class, CASE WHEN MIN(z) = MAX(z) THEN MIN(z) - 0.5 ELSE MIN(z) END AS lo,
             CASE WHEN MIN(z) = MAX(z) THEN MAX(z) + 0.5 ELSE MAX(z) END AS hi FROM c GROUP BY class),
e AS (SELECT class, lo, hi, list_transform(range(0, 30), lambda i: lo + i * ((hi - lo) / 30)) AS edges FROM r),
b AS (SELECT c.class, len(list_filter(e.edges, lambda x: x <= c.z)) AS bin FROM c JOIN e USING (class)),
n AS (SELECT class, bin, COUNT(*) AS count FROM b GROUP BY class, bin),
g AS (SELECT class, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM e)
SELECT g.class, g.bin, e.edges[g.bin] AS "left", CASE WHEN g.bin = 30 THEN e.hi ELSE e.edges[g.bin + 1] END AS "right",
       COALESCE(n.count, 0) AS count
FROM g JOIN e USING (class) LEFT JOIN n ON n.class = g.class AND n.bin = g.bin
