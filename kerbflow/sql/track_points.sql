-- Per device and instant the least valid position, with the leg that leads to it and the start of its trip.
-- uses: history
WITH points AS (
    SELECT DISTINCT ON (device_id, timestamp) device_id, timestamp, lat, lon
    FROM history
    WHERE feed = 'vehicle' AND valid AND device_id IS NOT NULL AND timestamp IS NOT NULL
    ORDER BY device_id, timestamp, lat, lon
), legs AS (
    SELECT *,
        row_number() OVER track AS place,
        (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER track)) / 1e6 AS leg_seconds,
        2 * 6371 * asin(sqrt(
            sin(radians(lat - lag(lat) OVER track) / 2) ^ 2
            + cos(radians(lag(lat) OVER track)) * cos(radians(lat)) * sin(radians(lon - lag(lon) OVER track) / 2) ^ 2
        )) AS leg_km
    FROM points
    WINDOW track AS (PARTITION BY device_id ORDER BY timestamp)
)
SELECT *,
    leg_km / (leg_seconds / 3600) AS leg_kmh,
    max(timestamp) FILTER (leg_seconds IS NULL OR leg_seconds > 900)
        OVER (PARTITION BY device_id ORDER BY timestamp) AS trip_start
FROM legs
