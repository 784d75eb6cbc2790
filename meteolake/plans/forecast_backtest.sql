-- The temperature forecast fitted afresh at every month's end, against the values stored for the next 30 days.
WITH facts AS (
    SELECT station_id, date, CAST(temp_mean AS DOUBLE) AS value FROM observations WHERE temp_mean IS NOT NULL
), cutoffs AS (
    SELECT DISTINCT last_day(date) AS cutoff FROM facts
), history AS (
    SELECT c.cutoff, f.* FROM cutoffs c JOIN facts f ON f.date <= c.cutoff
), normals AS (
    SELECT cutoff, station_id, month(date) AS month, avg(value) AS normal FROM history GROUP BY ALL
), overall AS (
    SELECT cutoff, station_id, avg(value) AS overall, max(date) AS last_date, arg_max(value, date) AS last_value
    FROM history GROUP BY ALL
), forecasts AS (
    SELECT o.cutoff, date_diff('day', o.cutoff, f.date) AS lead, f.value, o.last_value,
           coalesce(ahead.normal, o.overall) AS baseline,
           (o.last_value - latest.normal) * pow(0.7, date_diff('day', o.last_date, f.date)) AS shift
    FROM overall o
    JOIN facts f ON f.station_id = o.station_id AND f.date > o.cutoff AND f.date <= o.cutoff + 30
    JOIN normals latest ON latest.cutoff = o.cutoff AND latest.station_id = o.station_id AND latest.month = month(o.last_date)
    LEFT JOIN normals ahead ON ahead.cutoff = o.cutoff AND ahead.station_id = o.station_id AND ahead.month = month(f.date)
)
SELECT cutoff, CAST(lead AS INTEGER) AS lead, count(*) AS n, avg(abs(baseline + shift - value)) AS mae,
       avg(abs(baseline - value)) AS mae_baseline, avg(abs(last_value - value)) AS mae_last
FROM forecasts
GROUP BY cutoff, lead
