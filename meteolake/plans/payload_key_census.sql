-- Object keys of the response day objects and how often they appear.
SELECT k AS json_key, COUNT(*) AS elements, COUNT(DISTINCT request_id) AS requests FROM (SELECT request_id, unnest(json_keys(e)) AS k FROM (SELECT request_id, station_id AS requested_station, requested_at, unnest(json_extract(body, '$[*]')) AS e FROM payloads WHERE (status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY' AND list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')) IS NOT FALSE))) GROUP BY k
