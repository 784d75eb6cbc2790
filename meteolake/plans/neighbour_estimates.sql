-- Every station-day beside the median of what its five nearest stations suggest, with all pairs of stations compared.
WITH facts AS (
  SELECT station_id, date, CAST(temp_mean AS DOUBLE) AS value FROM observations WHERE temp_mean IS NOT NULL),
coordinates AS (
  SELECT station_id,
    CASE WHEN regexp_matches(latitude, '^[0-9]+[0-5][0-9][0-5][0-9][NS]$') THEN (CASE WHEN latitude LIKE '%S' THEN -1 ELSE 1 END) *
      (CAST(latitude[:-6] AS DOUBLE) + (CAST(latitude[-5:-4] AS DOUBLE) * 60 + CAST(latitude[-3:-2] AS DOUBLE)) / 3600) END AS y,
    CASE WHEN regexp_matches(longitude, '^[0-9]+[0-5][0-9][0-5][0-9][EW]$') THEN (CASE WHEN longitude LIKE '%W' THEN -1 ELSE 1 END) *
      (CAST(longitude[:-6] AS DOUBLE) + (CAST(longitude[-5:-4] AS DOUBLE) * 60 + CAST(longitude[-3:-2] AS DOUBLE)) / 3600) END AS x
  FROM stations),
placed AS (
  SELECT * FROM coordinates WHERE x IS NOT NULL AND y IS NOT NULL AND station_id IN (SELECT station_id FROM facts)),
pairs AS (
  SELECT a.station_id, b.station_id AS neighbour,
    round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.y - a.y) / 2), 2)
      + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2))))) AS metres
  FROM placed a JOIN placed b ON a.station_id <> b.station_id),
nearest AS (
  SELECT station_id, neighbour FROM pairs
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY metres, neighbour) <= 5),
apart AS (
  SELECT n.station_id, n.neighbour, avg(o.value - t.value) AS apart
  FROM nearest n JOIN facts o ON o.station_id = n.station_id JOIN facts t ON t.station_id = n.neighbour AND t.date = o.date
  GROUP BY ALL),
days AS (
  SELECT station_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM facts WHERE station_id IN (SELECT station_id FROM placed) GROUP BY station_id),
suggested AS (
  SELECT a.station_id, t.date, median(t.value + a.apart) AS expected, count(*) AS used
  FROM apart a JOIN facts t ON t.station_id = a.neighbour GROUP BY ALL),
judged AS (
  SELECT d.station_id, d.date, f.value, s.expected, CAST(coalesce(s.used, 0) AS INTEGER) AS used, f.value - s.expected AS off
  FROM days d LEFT JOIN facts f USING (station_id, date) LEFT JOIN suggested s USING (station_id, date))
SELECT station_id, date, value, expected, used,
  coalesce(abs(off - avg(off) OVER station) > 3 * stddev_pop(off) OVER station + 1e-9, false) AS is_suspect
FROM judged WINDOW station AS (PARTITION BY station_id)
