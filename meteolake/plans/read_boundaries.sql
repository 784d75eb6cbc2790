-- Map features with integer codes and nested polygon coordinates.
SELECT CAST(province_code AS SMALLINT) AS province_code, name, CAST(community_code AS SMALLINT) AS community_code, CASE json_extract_string(geometry, '$.type') WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])] WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polygons FROM boundaries
