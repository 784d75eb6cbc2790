-- All-dates province summary as one row per province and metric.
WITH s AS (
  SELECT CAST(p.code AS SMALLINT) AS province_code, p.province,
         CAST(SUM(o.altitude) AS DOUBLE) / COUNT(o.altitude) AS altitude,
         CAST(SUM(o.temp_mean) AS DOUBLE) / COUNT(o.temp_mean) AS temp_mean,
         CAST(SUM(o.temp_min) AS DOUBLE) / COUNT(o.temp_min) AS temp_min,
         CAST(SUM(o.temp_max) AS DOUBLE) / COUNT(o.temp_max) AS temp_max,
         CAST(SUM(o.precip) AS DOUBLE) / COUNT(o.precip) AS precip,
         CAST(SUM(o.gust) AS DOUBLE) / COUNT(o.gust) * 3.6 AS gust_kmh,
         CAST(SUM(o.humidity) AS DOUBLE) / COUNT(o.humidity) AS humidity
  FROM observations o
  JOIN (SELECT CAST(province_code AS INTEGER) AS code, province FROM provinces) p ON o.province_code = p.code
  GROUP BY p.code, p.province)
SELECT province_code, province, 'altitude' AS metric, 'm' AS unit, altitude AS value FROM s UNION ALL
SELECT province_code, province, 'temp_mean', '°C', temp_mean FROM s UNION ALL
SELECT province_code, province, 'temp_min', '°C', temp_min FROM s UNION ALL
SELECT province_code, province, 'temp_max', '°C', temp_max FROM s UNION ALL
SELECT province_code, province, 'precip', 'mm', precip FROM s UNION ALL
SELECT province_code, province, 'gust_kmh', 'km/h', gust_kmh FROM s UNION ALL
SELECT province_code, province, 'humidity', '%', humidity FROM s
