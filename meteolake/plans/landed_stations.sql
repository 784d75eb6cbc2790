-- Per requested station: landed rows, runs and the span of parseable dates.
SELECT requested_station AS station_id, COUNT(*) AS landed_rows, COUNT(DISTINCT batch_id) AS runs, MIN(CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END) AS first_date, MAX(CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END) AS last_date FROM readings WHERE requested_station IS NOT NULL GROUP BY requested_station
