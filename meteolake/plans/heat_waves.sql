-- Runs of three or more days on which at least a tenth of the stations beat 95 % of their own summer highs.
WITH summers AS (
    SELECT station_id, list(temp_max) AS highs
    FROM observations
    WHERE temp_max IS NOT NULL AND month(date) IN (7, 8)
    GROUP BY station_id
), judged AS (
    SELECT o.station_id, o.date, o.temp_max,
           100 * len(list_filter(s.highs, lambda h: h < o.temp_max)) >= 95 * len(s.highs) AS hot
    FROM observations o JOIN summers s USING (station_id)
    WHERE o.temp_max IS NOT NULL
), dates AS (
    SELECT date, count(*) FILTER (hot) / count(*) AS share
    FROM judged
    GROUP BY date
    HAVING 10 * count(*) FILTER (hot) >= count(*)
), runs AS (
    SELECT date, share, date - CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS run FROM dates
), waves AS (
    SELECT run, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days, max(share) AS peak_share
    FROM runs
    GROUP BY run
    HAVING count(*) >= 3
)
SELECT w.first_date, w.last_date, w.days,
       (SELECT min(r.date) FROM runs r WHERE r.run = w.run AND r.share = w.peak_share) AS peak_date,
       w.peak_share, count(DISTINCT j.station_id) AS stations, CAST(max(j.temp_max) AS DOUBLE) AS max_temp
FROM waves w JOIN judged j ON j.hot AND j.date BETWEEN w.first_date AND w.last_date
GROUP BY ALL
