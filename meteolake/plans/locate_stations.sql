-- The province of every station by its coordinates, with ray casting over the edges of all rings, and the stated one.
WITH s AS (
  SELECT station_id, province,
    CASE WHEN regexp_matches(latitude, '^[0-9]+[0-5][0-9][0-5][0-9][NS]$') THEN (CASE WHEN latitude LIKE '%S' THEN -1 ELSE 1 END) *
      (CAST(latitude[:-6] AS DOUBLE) + (CAST(latitude[-5:-4] AS DOUBLE) * 60 + CAST(latitude[-3:-2] AS DOUBLE)) / 3600) END AS y,
    CASE WHEN regexp_matches(longitude, '^[0-9]+[0-5][0-9][0-5][0-9][EW]$') THEN (CASE WHEN longitude LIKE '%W' THEN -1 ELSE 1 END) *
      (CAST(longitude[:-6] AS DOUBLE) + (CAST(longitude[-5:-4] AS DOUBLE) * 60 + CAST(longitude[-3:-2] AS DOUBLE)) / 3600) END AS x
  FROM stations),
shapes AS (
  SELECT CAST(province_code AS SMALLINT) AS code, CASE WHEN geometry->>'type' = 'Polygon' THEN [CAST(geometry->'coordinates' AS DOUBLE[][][])]
    ELSE CAST(geometry->'coordinates' AS DOUBLE[][][][]) END AS polygons FROM boundaries),
polygons AS (SELECT code, generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings FROM shapes),
rings AS (SELECT code, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS points FROM polygons),
edges AS (SELECT code, polygon, ring, unnest(list_zip(points[:-2], points[2:])) AS e FROM rings),
crossed AS (
  SELECT s.station_id, code, polygon, ring, count(*) % 2 AS odd FROM s JOIN edges
    ON (e[1][2] > y) <> (e[2][2] > y) AND x < (e[2][1] - e[1][1]) * (y - e[1][2]) / (e[2][2] - e[1][2]) + e[1][1] GROUP BY ALL),
located AS (
  SELECT station_id, min(code) AS code FROM (SELECT station_id, code FROM crossed GROUP BY station_id, code, polygon
    HAVING max(CASE WHEN ring = 1 THEN odd ELSE 0 END) = 1 AND max(CASE WHEN ring > 1 THEN odd ELSE 0 END) = 0) GROUP BY station_id)
SELECT s.station_id, y AS latitude, x AS longitude, l.code AS located_code, CAST(p.province_code AS SMALLINT) AS stated_code,
  l.code = CAST(p.province_code AS SMALLINT) AS agrees
FROM s LEFT JOIN located l USING (station_id) LEFT JOIN province_aliases a ON a.alias = s.province
  LEFT JOIN provinces p ON p.province = COALESCE(a.canonical, s.province)
