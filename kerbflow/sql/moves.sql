-- Consecutive track points in different but nearby fine cells, 10 to 120 seconds apart.
-- uses: track_points
SELECT
    lag(floor(lat * 500)::INT) OVER track AS from_lat, lag(floor(lon * 500)::INT) OVER track AS from_lon,
    floor(lat * 500)::INT AS to_lat, floor(lon * 500)::INT AS to_lon, leg_seconds AS seconds
FROM track_points
WINDOW track AS (PARTITION BY device_id ORDER BY timestamp)
QUALIFY seconds BETWEEN 10 AND 120 AND greatest(abs(to_lat - from_lat), abs(to_lon - from_lon)) BETWEEN 1 AND 5
