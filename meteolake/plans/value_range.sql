-- Minimum, maximum and count of each measure per province.
SELECT province_code, measure, MIN(v) AS low, MAX(v) AS high, COUNT(v) AS n_values
FROM (
  SELECT province_code, 'temp_mean' AS measure, CAST(temp_mean AS DOUBLE) AS v FROM observations UNION ALL
  SELECT province_code, 'temp_min', CAST(temp_min AS DOUBLE) FROM observations UNION ALL
  SELECT province_code, 'temp_max', CAST(temp_max AS DOUBLE) FROM observations UNION ALL
  SELECT province_code, 'precip', CAST(precip AS DOUBLE) FROM observations UNION ALL
  SELECT province_code, 'wind_mean', CAST(wind_mean AS DOUBLE) FROM observations UNION ALL
  SELECT province_code, 'gust', CAST(gust AS DOUBLE) FROM observations UNION ALL
  SELECT province_code, 'humidity', CAST(humidity AS DOUBLE) FROM observations)
WHERE province_code IS NOT NULL
GROUP BY province_code, measure
