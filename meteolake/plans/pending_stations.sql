-- Catalogue stations with no landed row.
SELECT station_id, station_name, province FROM stations s WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.requested_station = s.station_id)
