-- Province summary for 2024 limited to the community of the province with the most rows.
WITH counts AS (
  SELECT province_code, COUNT(*) AS n FROM observations WHERE province_code IS NOT NULL GROUP BY 1),
chosen AS (
  SELECT c.community_code FROM counts
  JOIN provinces p ON CAST(p.province_code AS INTEGER) = counts.province_code
  JOIN communities c ON CAST(c.community_code AS INTEGER) = CAST(p.community_code AS INTEGER)
  ORDER BY counts.n DESC, counts.province_code LIMIT 1),
members AS (
  SELECT CAST(province_code AS INTEGER) AS code, province FROM provinces
  WHERE CAST(community_code AS INTEGER) IN (SELECT CAST(community_code AS INTEGER) FROM chosen))
SELECT CAST(p.code AS SMALLINT) AS province_code, p.province,
       CAST(SUM(o.altitude) AS DOUBLE) / COUNT(o.altitude) AS altitude,
       CAST(SUM(o.temp_mean) AS DOUBLE) / COUNT(o.temp_mean) AS temp_mean,
       CAST(SUM(o.temp_min) AS DOUBLE) / COUNT(o.temp_min) AS temp_min,
       CAST(SUM(o.temp_max) AS DOUBLE) / COUNT(o.temp_max) AS temp_max,
       CAST(SUM(o.precip) AS DOUBLE) / COUNT(o.precip) AS precip,
       CAST(SUM(o.gust) AS DOUBLE) / COUNT(o.gust) * 3.6 AS gust_kmh,
       CAST(SUM(o.humidity) AS DOUBLE) / COUNT(o.humidity) AS humidity
FROM observations o JOIN members p ON o.province_code = p.code
WHERE o.date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY p.code, p.province
ORDER BY 1
