-- Area and area-weighted planar centroid of every map feature.
WITH b AS (SELECT CAST(province_code AS SMALLINT) AS province_code, CASE json_extract_string(geometry, '$.type') WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])] WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polys FROM boundaries),
p AS (SELECT province_code, unnest(polys) AS poly FROM b),
r AS (SELECT province_code, unnest(poly) AS ring, generate_subscripts(poly, 1) AS ri FROM p),
s AS (SELECT province_code, ri,
             list_sum(list_transform(range(1, len(ring)), lambda i: (ring[i][1] * ring[i + 1][2] - ring[i + 1][1] * ring[i][2]))) AS a,
             list_sum(list_transform(range(1, len(ring)), lambda i: (ring[i][1] + ring[i + 1][1]) * (ring[i][1] * ring[i + 1][2] - ring[i + 1][1] * ring[i][2]))) AS mx,
             list_sum(list_transform(range(1, len(ring)), lambda i: (ring[i][2] + ring[i + 1][2]) * (ring[i][1] * ring[i + 1][2] - ring[i + 1][1] * ring[i][2]))) AS my
      FROM r),
v AS (SELECT province_code, CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END * (abs(a) / 2) AS w,
             CASE WHEN a <> 0 THEN mx / (3.0 * a) END AS cx, CASE WHEN a <> 0 THEN my / (3.0 * a) END AS cy FROM s),
t AS (SELECT province_code, SUM(w) AS area, SUM(CASE WHEN w <> 0 THEN w * cx ELSE 0.0 END) AS sx,
             SUM(CASE WHEN w <> 0 THEN w * cy ELSE 0.0 END) AS sy FROM v GROUP BY province_code)
SELECT province_code, area, CASE WHEN area <> 0 THEN sx / area END AS cx, CASE WHEN area <> 0 THEN sy / area END AS cy FROM t
