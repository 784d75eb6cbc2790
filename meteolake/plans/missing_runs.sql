-- Every maximal run of missing values per station and measure.
WITH a AS (SELECT station_id, date, pos, COALESCE(last_value(CASE WHEN temp_mean IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS a_temp_mean, temp_mean IS NULL AS n_temp_mean, COALESCE(last_value(CASE WHEN temp_min IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS a_temp_min, temp_min IS NULL AS n_temp_min, COALESCE(last_value(CASE WHEN temp_max IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS a_temp_max, temp_max IS NULL AS n_temp_max, COALESCE(last_value(CASE WHEN precip IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS a_precip, precip IS NULL AS n_precip, COALESCE(last_value(CASE WHEN wind_mean IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS a_wind_mean, wind_mean IS NULL AS n_wind_mean, COALESCE(last_value(CASE WHEN gust IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS a_gust, gust IS NULL AS n_gust, COALESCE(last_value(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS a_humidity, humidity IS NULL AS n_humidity FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date, extracted_at, batch_id, t_temp_mean NULLS FIRST, t_temp_min NULLS FIRST, t_temp_max NULLS FIRST, t_precip NULLS FIRST, t_wind_mean NULLS FIRST, t_gust NULLS FIRST, t_humidity NULLS FIRST) AS pos FROM (SELECT station_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END AS date, extracted_at, batch_id, t_temp_mean, t_temp_min, t_temp_max, t_precip, t_wind_mean, t_gust, t_humidity, temp_mean, temp_min, temp_max, precip, wind_mean, gust, humidity FROM (SELECT station_id, date, extracted_at, batch_id, t_temp_mean, t_temp_min, t_temp_max, t_precip, t_wind_mean, t_gust, t_humidity, CASE WHEN (temp_min IS NOT NULL AND temp_max IS NOT NULL AND temp_min > temp_max) THEN NULL ELSE temp_mean END AS temp_mean, CASE WHEN (temp_min IS NOT NULL AND temp_max IS NOT NULL AND temp_min > temp_max) THEN NULL ELSE temp_min END AS temp_min, CASE WHEN (temp_min IS NOT NULL AND temp_max IS NOT NULL AND temp_min > temp_max) THEN NULL ELSE temp_max END AS temp_max, precip, wind_mean, gust, humidity FROM (SELECT station_id, date, extracted_at, batch_id, t_temp_mean, t_temp_min, t_temp_max, t_precip, t_wind_mean, t_gust, t_humidity, CASE WHEN temp_mean >= -20 AND temp_mean <= 45 THEN temp_mean END AS temp_mean, CASE WHEN temp_min >= -25 AND temp_min <= 45 THEN temp_min END AS temp_min, CASE WHEN temp_max >= -25 AND temp_max <= 50 THEN temp_max END AS temp_max, CASE WHEN precip <= 300 THEN precip END AS precip, CASE WHEN wind_mean <= 25 THEN wind_mean END AS wind_mean, CASE WHEN gust <= 50 THEN gust END AS gust, CASE WHEN humidity >= 5 AND humidity <= 100 THEN humidity END AS humidity FROM (SELECT station_id, date, extracted_at, batch_id, temp_mean AS t_temp_mean, temp_min AS t_temp_min, temp_max AS t_temp_max, precip AS t_precip, wind_mean AS t_wind_mean, gust AS t_gust, humidity AS t_humidity, CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_mean, CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_min, CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_max, CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS precip, CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS wind_mean, CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS gust, CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS humidity FROM readings))) WHERE station_id IS NOT NULL AND CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END IS NOT NULL)))
SELECT 'temp_mean' AS measure, station_id, arg_min(date, pos) AS run_start, arg_max(date, pos) AS run_end, COUNT(*) AS run_rows FROM a WHERE n_temp_mean GROUP BY station_id, a_temp_mean
UNION ALL
SELECT 'temp_min' AS measure, station_id, arg_min(date, pos) AS run_start, arg_max(date, pos) AS run_end, COUNT(*) AS run_rows FROM a WHERE n_temp_min GROUP BY station_id, a_temp_min
UNION ALL
SELECT 'temp_max' AS measure, station_id, arg_min(date, pos) AS run_start, arg_max(date, pos) AS run_end, COUNT(*) AS run_rows FROM a WHERE n_temp_max GROUP BY station_id, a_temp_max
UNION ALL
SELECT 'precip' AS measure, station_id, arg_min(date, pos) AS run_start, arg_max(date, pos) AS run_end, COUNT(*) AS run_rows FROM a WHERE n_precip GROUP BY station_id, a_precip
UNION ALL
SELECT 'wind_mean' AS measure, station_id, arg_min(date, pos) AS run_start, arg_max(date, pos) AS run_end, COUNT(*) AS run_rows FROM a WHERE n_wind_mean GROUP BY station_id, a_wind_mean
UNION ALL
SELECT 'gust' AS measure, station_id, arg_min(date, pos) AS run_start, arg_max(date, pos) AS run_end, COUNT(*) AS run_rows FROM a WHERE n_gust GROUP BY station_id, a_gust
UNION ALL
SELECT 'humidity' AS measure, station_id, arg_min(date, pos) AS run_start, arg_max(date, pos) AS run_end, COUNT(*) AS run_rows FROM a WHERE n_humidity GROUP BY station_id, a_humidity
