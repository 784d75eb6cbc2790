-- Clean rows converted to the stored fact layout and storage precision.
SELECT c.batch_id, c.date, c.station_id, c.station_name, CAST(p.province_code AS SMALLINT) AS province_code, TRY_CAST(round(TRY_CAST(CAST(c.altitude AS VARCHAR) AS DECIMAL(38,20)), 0) AS INTEGER) AS altitude, TRY_CAST(round(TRY_CAST(CAST(c.temp_mean AS VARCHAR) AS DECIMAL(38,20)), 1) AS DECIMAL(4,1)) AS temp_mean, TRY_CAST(round(TRY_CAST(CAST(c.temp_min AS VARCHAR) AS DECIMAL(38,20)), 1) AS DECIMAL(4,1)) AS temp_min, TRY_CAST(round(TRY_CAST(CAST(c.temp_max AS VARCHAR) AS DECIMAL(38,20)), 1) AS DECIMAL(4,1)) AS temp_max, TRY_CAST(round(TRY_CAST(CAST(c.precip AS VARCHAR) AS DECIMAL(38,20)), 1) AS DECIMAL(5,1)) AS precip, TRY_CAST(round(TRY_CAST(CAST(c.wind_mean AS VARCHAR) AS DECIMAL(38,20)), 1) AS DECIMAL(4,1)) AS wind_mean, TRY_CAST(round(TRY_CAST(CAST(c.gust AS VARCHAR) AS DECIMAL(38,20)), 1) AS DECIMAL(4,1)) AS gust, TRY_CAST(round(TRY_CAST(CAST(c.humidity AS VARCHAR) AS DECIMAL(38,20)), 0) AS SMALLINT) AS humidity, CAST(date_trunc('second', c.extracted_at + INTERVAL 500 MILLISECOND) AS TIMESTAMP) AS extracted_at FROM (SELECT f.batch_id, f.station_id, f.station_name, COALESCE(a.canonical, f.province) AS province, CASE WHEN regexp_matches(replace(regexp_replace(f.altitude_text, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(f.altitude_text, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS altitude, f.date, f.temp_min, f.temp_max, f.temp_mean, COALESCE(f.precip, 0.0) AS precip, f.wind_mean, f.gust, f.humidity, CASE WHEN regexp_matches(f.extracted_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(f.extracted_at AS TIMESTAMP) END AS extracted_at, 0 AS row_id FROM (SELECT batch_id, station_id, station_name, province, altitude_text, date, extracted_at, pos, CASE WHEN temp_mean IS NOT NULL THEN temp_mean WHEN pp_temp_mean IS NULL AND qp_temp_mean IS NULL THEN NULL WHEN (COALESCE(qp_temp_mean, n + 1) - COALESCE(pp_temp_mean, 0) - 1) <= 3 THEN m_temp_mean WHEN pp_temp_mean IS NULL THEN qv_temp_mean WHEN qp_temp_mean IS NULL THEN pv_temp_mean ELSE pv_temp_mean + (qv_temp_mean - pv_temp_mean) * (pos - pp_temp_mean) / (qp_temp_mean - pp_temp_mean) END AS temp_mean, CASE WHEN temp_min IS NOT NULL THEN temp_min WHEN pp_temp_min IS NULL AND qp_temp_min IS NULL THEN NULL WHEN (COALESCE(qp_temp_min, n + 1) - COALESCE(pp_temp_min, 0) - 1) <= 3 THEN m_temp_min WHEN pp_temp_min IS NULL THEN qv_temp_min WHEN qp_temp_min IS NULL THEN pv_temp_min ELSE pv_temp_min + (qv_temp_min - pv_temp_min) * (pos - pp_temp_min) / (qp_temp_min - pp_temp_min) END AS temp_min, CASE WHEN temp_max IS NOT NULL THEN temp_max WHEN pp_temp_max IS NULL AND qp_temp_max IS NULL THEN NULL WHEN (COALESCE(qp_temp_max, n + 1) - COALESCE(pp_temp_max, 0) - 1) <= 3 THEN m_temp_max WHEN pp_temp_max IS NULL THEN qv_temp_max WHEN qp_temp_max IS NULL THEN pv_temp_max ELSE pv_temp_max + (qv_temp_max - pv_temp_max) * (pos - pp_temp_max) / (qp_temp_max - pp_temp_max) END AS temp_max, CASE WHEN precip IS NOT NULL THEN precip WHEN pp_precip IS NULL AND qp_precip IS NULL THEN NULL WHEN (COALESCE(qp_precip, n + 1) - COALESCE(pp_precip, 0) - 1) <= 3 THEN m_precip WHEN pp_precip IS NULL THEN qv_precip WHEN qp_precip IS NULL THEN pv_precip ELSE pv_precip + (qv_precip - pv_precip) * (pos - pp_precip) / (qp_precip - pp_precip) END AS precip, CASE WHEN wind_mean IS NOT NULL THEN wind_mean WHEN pp_wind_mean IS NULL AND qp_wind_mean IS NULL THEN NULL WHEN (COALESCE(qp_wind_mean, n + 1) - COALESCE(pp_wind_mean, 0) - 1) <= 3 THEN m_wind_mean WHEN pp_wind_mean IS NULL THEN qv_wind_mean WHEN qp_wind_mean IS NULL THEN pv_wind_mean ELSE pv_wind_mean + (qv_wind_mean - pv_wind_mean) * (pos - pp_wind_mean) / (qp_wind_mean - pp_wind_mean) END AS wind_mean, CASE WHEN gust IS NOT NULL THEN gust WHEN pp_gust IS NULL AND qp_gust IS NULL THEN NULL WHEN (COALESCE(qp_gust, n + 1) - COALESCE(pp_gust, 0) - 1) <= 3 THEN m_gust WHEN pp_gust IS NULL THEN qv_gust WHEN qp_gust IS NULL THEN pv_gust ELSE pv_gust + (qv_gust - pv_gust) * (pos - pp_gust) / (qp_gust - pp_gust) END AS gust, CASE WHEN humidity IS NOT NULL THEN humidity WHEN pp_humidity IS NULL AND qp_humidity IS NULL THEN NULL WHEN (COALESCE(qp_humidity, n + 1) - COALESCE(pp_humidity, 0) - 1) <= 3 THEN m_humidity WHEN pp_humidity IS NULL THEN qv_humidity WHEN qp_humidity IS NULL THEN pv_humidity ELSE pv_humidity + (qv_humidity - pv_humidity) * (pos - pp_humidity) / (qp_humidity - pp_humidity) END AS humidity FROM (SELECT *, last_value(CASE WHEN temp_mean IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_temp_mean, last_value(CASE WHEN temp_mean IS NOT NULL THEN temp_mean END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_temp_mean, first_value(CASE WHEN temp_mean IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qp_temp_mean, first_value(CASE WHEN temp_mean IS NOT NULL THEN temp_mean END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qv_temp_mean, quantile_cont(temp_mean, 0.5) OVER (PARTITION BY station_id) AS m_temp_mean, last_value(CASE WHEN temp_min IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_temp_min, last_value(CASE WHEN temp_min IS NOT NULL THEN temp_min END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_temp_min, first_value(CASE WHEN temp_min IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qp_temp_min, first_value(CASE WHEN temp_min IS NOT NULL THEN temp_min END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qv_temp_min, quantile_cont(temp_min, 0.5) OVER (PARTITION BY station_id) AS m_temp_min, last_value(CASE WHEN temp_max IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_temp_max, last_value(CASE WHEN temp_max IS NOT NULL THEN temp_max END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_temp_max, first_value(CASE WHEN temp_max IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qp_temp_max, first_value(CASE WHEN temp_max IS NOT NULL THEN temp_max END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qv_temp_max, quantile_cont(temp_max, 0.5) OVER (PARTITION BY station_id) AS m_temp_max, last_value(CASE WHEN precip IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_precip, last_value(CASE WHEN precip IS NOT NULL THEN precip END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_precip, first_value(CASE WHEN precip IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qp_precip, first_value(CASE WHEN precip IS NOT NULL THEN precip END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qv_precip, quantile_cont(precip, 0.5) OVER (PARTITION BY station_id) AS m_precip, last_value(CASE WHEN wind_mean IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_wind_mean, last_value(CASE WHEN wind_mean IS NOT NULL THEN wind_mean END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_wind_mean, first_value(CASE WHEN wind_mean IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qp_wind_mean, first_value(CASE WHEN wind_mean IS NOT NULL THEN wind_mean END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qv_wind_mean, quantile_cont(wind_mean, 0.5) OVER (PARTITION BY station_id) AS m_wind_mean, last_value(CASE WHEN gust IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_gust, last_value(CASE WHEN gust IS NOT NULL THEN gust END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_gust, first_value(CASE WHEN gust IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qp_gust, first_value(CASE WHEN gust IS NOT NULL THEN gust END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qv_gust, quantile_cont(gust, 0.5) OVER (PARTITION BY station_id) AS m_gust, last_value(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_humidity, last_value(CASE WHEN humidity IS NOT NULL THEN humidity END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_humidity, first_value(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qp_humidity, first_value(CASE WHEN humidity IS NOT NULL THEN humidity END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qv_humidity, quantile_cont(humidity, 0.5) OVER (PARTITION BY station_id) AS m_humidity, COUNT(*) OVER (PARTITION BY station_id) AS n FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date, extracted_at, batch_id, t_temp_mean NULLS FIRST, t_temp_min NULLS FIRST, t_temp_max NULLS FIRST, t_precip NULLS FIRST, t_wind_mean NULLS FIRST, t_gust NULLS FIRST, t_humidity NULLS FIRST, station_name NULLS FIRST, province NULLS FIRST, altitude_text NULLS FIRST) AS pos FROM (SELECT station_id, station_name, province, altitude_text, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END AS date, extracted_at, batch_id, t_temp_mean, t_temp_min, t_temp_max, t_precip, t_wind_mean, t_gust, t_humidity, temp_mean, temp_min, temp_max, precip, wind_mean, gust, humidity FROM (SELECT station_id, station_name, province, altitude_text, date, extracted_at, batch_id, t_temp_mean, t_temp_min, t_temp_max, t_precip, t_wind_mean, t_gust, t_humidity, altitude, CASE WHEN (temp_min IS NOT NULL AND temp_max IS NOT NULL AND temp_min > temp_max) THEN NULL ELSE temp_mean END AS temp_mean, CASE WHEN (temp_min IS NOT NULL AND temp_max IS NOT NULL AND temp_min > temp_max) THEN NULL ELSE temp_min END AS temp_min, CASE WHEN (temp_min IS NOT NULL AND temp_max IS NOT NULL AND temp_min > temp_max) THEN NULL ELSE temp_max END AS temp_max, precip, wind_mean, gust, humidity FROM (SELECT station_id, station_name, province, altitude_text, date, extracted_at, batch_id, t_temp_mean, t_temp_min, t_temp_max, t_precip, t_wind_mean, t_gust, t_humidity, altitude, CASE WHEN temp_mean >= -20 AND temp_mean <= 45 THEN temp_mean END AS temp_mean, CASE WHEN temp_min >= -25 AND temp_min <= 45 THEN temp_min END AS temp_min, CASE WHEN temp_max >= -25 AND temp_max <= 50 THEN temp_max END AS temp_max, CASE WHEN precip <= 300 THEN precip END AS precip, CASE WHEN wind_mean <= 25 THEN wind_mean END AS wind_mean, CASE WHEN gust <= 50 THEN gust END AS gust, CASE WHEN humidity >= 5 AND humidity <= 100 THEN humidity END AS humidity FROM (SELECT station_id, station_name, province, altitude AS altitude_text, date, extracted_at, batch_id, temp_mean AS t_temp_mean, temp_min AS t_temp_min, temp_max AS t_temp_max, precip AS t_precip, wind_mean AS t_wind_mean, gust AS t_gust, humidity AS t_humidity, CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS altitude, CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_mean, CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_min, CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_max, CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS precip, CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS wind_mean, CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS gust, CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS humidity FROM readings))) WHERE station_id IS NOT NULL AND CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END IS NOT NULL)) WINDOW w AS (PARTITION BY station_id ORDER BY pos))) f LEFT JOIN province_aliases a ON a.alias = f.province WHERE f.temp_mean IS NOT NULL) c LEFT JOIN provinces p ON p.province = c.province
