-- Minimum and maximum temperature pairs per station-day.
SELECT station_id, date, CAST(month(date) AS INTEGER) AS month,
       CAST(temp_min AS DOUBLE) AS temp_min, CAST(temp_max AS DOUBLE) AS temp_max
FROM observations WHERE temp_min IS NOT NULL AND temp_max IS NOT NULL
