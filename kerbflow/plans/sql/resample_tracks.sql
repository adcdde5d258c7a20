-- uses: track_points
WITH candidates AS (
    SELECT a.device_id, a, b,
        unnest(generate_series(date_trunc('minute', a.timestamp), b.timestamp, INTERVAL 1 MINUTE)) AS minute_time
    FROM track_points a JOIN track_points b ON b.device_id = a.device_id AND b.place = a.place + 1
    WHERE b.leg_seconds <= 300
), between_points AS (
    SELECT *, (epoch_us(minute_time) - epoch_us(a.timestamp)) / 1e6 / b.leg_seconds AS share
    FROM candidates WHERE minute_time > a.timestamp AND minute_time < b.timestamp
)
SELECT device_id, timestamp AS minute_time, lat, lon, false AS interpolated
FROM track_points WHERE timestamp = date_trunc('minute', timestamp)
UNION ALL
SELECT device_id, minute_time, a.lat + (b.lat - a.lat) * share, a.lon + (b.lon - a.lon) * share, true
FROM between_points
