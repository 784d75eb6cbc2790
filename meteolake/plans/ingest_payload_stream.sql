-- Every day row of every valid successful response, stamped with its request time.
SELECT p.date, p.station_id, p.station_name, p.province, p.altitude, p.temp_mean, p.temp_min, p.temp_max, p.precip, p.wind_mean, p.gust, p.humidity, p.time_min, p.time_max, p.gust_dir, CAST(NULL AS VARCHAR) AS gust_time, p.sun_hours, CAST(NULL AS VARCHAR) AS pressure_max, CAST(NULL AS VARCHAR) AS pressure_min, p.requested_station, s.station_name AS requested_name, strftime(p.requested_at, '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at, '00000000-0000-4000-8000-000000000002' AS batch_id FROM (SELECT request_id, requested_station, requested_at, json_extract_string(e, '$."date"') AS date, json_extract_string(e, '$."station_id"') AS station_id, json_extract_string(e, '$."station_name"') AS station_name, json_extract_string(e, '$."province"') AS province, json_extract_string(e, '$."altitude"') AS altitude, json_extract_string(e, '$."temp_mean"') AS temp_mean, json_extract_string(e, '$."temp_min"') AS temp_min, json_extract_string(e, '$."temp_max"') AS temp_max, json_extract_string(e, '$."precip"') AS precip, json_extract_string(e, '$."wind_mean"') AS wind_mean, json_extract_string(e, '$."gust"') AS gust, json_extract_string(e, '$."humidity"') AS humidity, json_extract_string(e, '$."time_min"') AS time_min, json_extract_string(e, '$."time_max"') AS time_max, json_extract_string(e, '$."gust_dir"') AS gust_dir, json_extract_string(e, '$."sun_hours"') AS sun_hours FROM (SELECT request_id, station_id AS requested_station, requested_at, unnest(json_extract(body, '$[*]')) AS e FROM payloads WHERE (status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY' AND list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')) IS NOT FALSE))) p LEFT JOIN stations s ON s.station_id = p.requested_station
