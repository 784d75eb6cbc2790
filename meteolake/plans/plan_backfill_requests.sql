-- Every catalogue station crossed with every request window, with its request path.
SELECT s.station_id, w.window_start, w.window_end, 'daily/from/' || strftime(w.window_start, '%Y-%m-%d') || 'T00:00:00UTC/to/' || strftime(w.window_end, '%Y-%m-%d') || 'T00:00:00UTC/station/' || s.station_id AS request_path FROM stations s CROSS JOIN windows w
