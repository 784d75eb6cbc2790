-- Station-days landed more than once, exact repeats told from re-landed copies.
SELECT station_id, d AS date, COUNT(*) AS copies, COUNT(DISTINCT batch_id) AS runs, COUNT(DISTINCT ROW(temp_mean, temp_min, temp_max, precip, wind_mean, gust, humidity)) = 1 AS identical FROM (SELECT station_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END AS d, batch_id, temp_mean, temp_min, temp_max, precip, wind_mean, gust, humidity FROM readings) WHERE station_id IS NOT NULL AND d IS NOT NULL GROUP BY station_id, d HAVING COUNT(*) >= 2
