-- What the merge would change, per year and measure. "merged" is the fact table after it, as upsert_facts.sql states it.
WITH pairs AS (
  SELECT year(m.date) AS year, o.date IS NULL AS is_new, unnest([
    {'measure': 'temp_mean', 'new': CAST(m.temp_mean AS DOUBLE), 'old': CAST(o.temp_mean AS DOUBLE)},
    {'measure': 'temp_min', 'new': CAST(m.temp_min AS DOUBLE), 'old': CAST(o.temp_min AS DOUBLE)},
    {'measure': 'temp_max', 'new': CAST(m.temp_max AS DOUBLE), 'old': CAST(o.temp_max AS DOUBLE)},
    {'measure': 'precip', 'new': CAST(m.precip AS DOUBLE), 'old': CAST(o.precip AS DOUBLE)},
    {'measure': 'wind_mean', 'new': CAST(m.wind_mean AS DOUBLE), 'old': CAST(o.wind_mean AS DOUBLE)},
    {'measure': 'gust', 'new': CAST(m.gust AS DOUBLE), 'old': CAST(o.gust AS DOUBLE)},
    {'measure': 'humidity', 'new': CAST(m.humidity AS DOUBLE), 'old': CAST(o.humidity AS DOUBLE)}]) AS p
  FROM merged m LEFT JOIN observations o ON o.date = m.date AND o.station_id = m.station_id)
SELECT year, p.measure AS measure, count(*) FILTER (is_new) AS added,
  count(*) FILTER (NOT is_new AND p.new IS DISTINCT FROM p.old) AS changed,
  count(*) FILTER (NOT is_new AND p.new IS NOT DISTINCT FROM p.old) AS unchanged,
  avg(p.new - p.old) AS mean_change, max(abs(p.new - p.old)) AS max_change
FROM pairs GROUP BY ALL
