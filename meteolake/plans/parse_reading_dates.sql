-- Raw rows with the observation date and extraction time parsed.
SELECT station_id, batch_id, date AS date_text, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END AS date, CASE WHEN regexp_matches(extracted_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(extracted_at AS TIMESTAMP) END AS extracted_at FROM readings
