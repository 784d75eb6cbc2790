-- How many parsed values the plausibility rules blank out.
SELECT 'temp_mean' AS measure, COUNT(*) FILTER (WHERE temp_mean IS NOT NULL AND NOT (temp_mean >= -20 AND temp_mean <= 45)) AS out_of_range FROM (SELECT station_id, date, extracted_at, batch_id, CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS altitude, CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_mean, CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_min, CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_max, CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS precip, CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS wind_mean, CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS gust, CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS humidity FROM readings)
UNION ALL
SELECT 'temp_min' AS measure, COUNT(*) FILTER (WHERE temp_min IS NOT NULL AND NOT (temp_min >= -25 AND temp_min <= 45)) AS out_of_range FROM (SELECT station_id, date, extracted_at, batch_id, CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS altitude, CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_mean, CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_min, CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_max, CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS precip, CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS wind_mean, CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS gust, CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS humidity FROM readings)
UNION ALL
SELECT 'temp_max' AS measure, COUNT(*) FILTER (WHERE temp_max IS NOT NULL AND NOT (temp_max >= -25 AND temp_max <= 50)) AS out_of_range FROM (SELECT station_id, date, extracted_at, batch_id, CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS altitude, CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_mean, CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_min, CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_max, CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS precip, CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS wind_mean, CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS gust, CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS humidity FROM readings)
UNION ALL
SELECT 'precip' AS measure, COUNT(*) FILTER (WHERE precip IS NOT NULL AND NOT (precip <= 300)) AS out_of_range FROM (SELECT station_id, date, extracted_at, batch_id, CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS altitude, CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_mean, CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_min, CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_max, CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS precip, CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS wind_mean, CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS gust, CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS humidity FROM readings)
UNION ALL
SELECT 'wind_mean' AS measure, COUNT(*) FILTER (WHERE wind_mean IS NOT NULL AND NOT (wind_mean <= 25)) AS out_of_range FROM (SELECT station_id, date, extracted_at, batch_id, CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS altitude, CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_mean, CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_min, CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_max, CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS precip, CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS wind_mean, CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS gust, CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS humidity FROM readings)
UNION ALL
SELECT 'gust' AS measure, COUNT(*) FILTER (WHERE gust IS NOT NULL AND NOT (gust <= 50)) AS out_of_range FROM (SELECT station_id, date, extracted_at, batch_id, CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS altitude, CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_mean, CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_min, CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_max, CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS precip, CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS wind_mean, CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS gust, CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS humidity FROM readings)
UNION ALL
SELECT 'humidity' AS measure, COUNT(*) FILTER (WHERE humidity IS NOT NULL AND NOT (humidity >= 5 AND humidity <= 100)) AS out_of_range FROM (SELECT station_id, date, extracted_at, batch_id, CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS altitude, CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_mean, CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_min, CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_max, CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS precip, CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS wind_mean, CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS gust, CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS humidity FROM readings)
UNION ALL
SELECT 'temperature_order', COUNT(*) FILTER (WHERE (temp_min IS NOT NULL AND temp_max IS NOT NULL AND temp_min > temp_max)) FROM (SELECT station_id, date, extracted_at, batch_id, altitude, CASE WHEN temp_mean >= -20 AND temp_mean <= 45 THEN temp_mean END AS temp_mean, CASE WHEN temp_min >= -25 AND temp_min <= 45 THEN temp_min END AS temp_min, CASE WHEN temp_max >= -25 AND temp_max <= 50 THEN temp_max END AS temp_max, CASE WHEN precip <= 300 THEN precip END AS precip, CASE WHEN wind_mean <= 25 THEN wind_mean END AS wind_mean, CASE WHEN gust <= 50 THEN gust END AS gust, CASE WHEN humidity >= 5 AND humidity <= 100 THEN humidity END AS humidity FROM (SELECT station_id, date, extracted_at, batch_id, CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS altitude, CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_mean, CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_min, CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS temp_max, CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS precip, CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS wind_mean, CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS gust, CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS humidity FROM readings))
