-- Per text column, raw values that do not parse and how many distinct ones.
SELECT 'date' AS column_name, COUNT(*) FILTER (WHERE date IS NOT NULL AND (CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END) IS NULL) AS failed, COUNT(DISTINCT CASE WHEN date IS NOT NULL AND (CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END) IS NULL THEN date END) AS distinct_failed FROM readings
UNION ALL
SELECT 'extracted_at' AS column_name, COUNT(*) FILTER (WHERE extracted_at IS NOT NULL AND (CASE WHEN regexp_matches(extracted_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(extracted_at AS TIMESTAMP) END) IS NULL) AS failed, COUNT(DISTINCT CASE WHEN extracted_at IS NOT NULL AND (CASE WHEN regexp_matches(extracted_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(extracted_at AS TIMESTAMP) END) IS NULL THEN extracted_at END) AS distinct_failed FROM readings
UNION ALL
SELECT 'altitude' AS column_name, COUNT(*) FILTER (WHERE altitude IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL) AS failed, COUNT(DISTINCT CASE WHEN altitude IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(altitude, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL THEN altitude END) AS distinct_failed FROM readings
UNION ALL
SELECT 'temp_mean' AS column_name, COUNT(*) FILTER (WHERE temp_mean IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL) AS failed, COUNT(DISTINCT CASE WHEN temp_mean IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL THEN temp_mean END) AS distinct_failed FROM readings
UNION ALL
SELECT 'temp_min' AS column_name, COUNT(*) FILTER (WHERE temp_min IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL) AS failed, COUNT(DISTINCT CASE WHEN temp_min IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_min, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL THEN temp_min END) AS distinct_failed FROM readings
UNION ALL
SELECT 'temp_max' AS column_name, COUNT(*) FILTER (WHERE temp_max IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL) AS failed, COUNT(DISTINCT CASE WHEN temp_max IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(temp_max, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL THEN temp_max END) AS distinct_failed FROM readings
UNION ALL
SELECT 'precip' AS column_name, COUNT(*) FILTER (WHERE precip IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL) AS failed, COUNT(DISTINCT CASE WHEN precip IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(precip, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL THEN precip END) AS distinct_failed FROM readings
UNION ALL
SELECT 'wind_mean' AS column_name, COUNT(*) FILTER (WHERE wind_mean IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL) AS failed, COUNT(DISTINCT CASE WHEN wind_mean IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(wind_mean, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL THEN wind_mean END) AS distinct_failed FROM readings
UNION ALL
SELECT 'gust' AS column_name, COUNT(*) FILTER (WHERE gust IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL) AS failed, COUNT(DISTINCT CASE WHEN gust IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(gust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL THEN gust END) AS distinct_failed FROM readings
UNION ALL
SELECT 'humidity' AS column_name, COUNT(*) FILTER (WHERE humidity IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL) AS failed, COUNT(DISTINCT CASE WHEN humidity IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(humidity, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL THEN humidity END) AS distinct_failed FROM readings
