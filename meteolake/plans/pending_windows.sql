-- Station and window pairs with no landed row dated inside the window.
SELECT s.station_id, w.window_start, w.window_end FROM stations s CROSS JOIN windows w WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.requested_station = s.station_id AND CASE WHEN regexp_matches(r.date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(TRY_STRPTIME(r.date, '%Y-%m-%d') AS DATE) END BETWEEN w.window_start AND w.window_end)
