WITH sightings AS (
    SELECT DISTINCT device_id, timestamp, lower(trim(camera_id, ' ')) AS camera
    FROM traffic_history WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND camera <> ''
), steps AS (
    SELECT device_id, lag(camera) OVER track AS from_camera, camera AS to_camera,
        (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER track)) / 1e6 AS seconds
    FROM sightings
    WINDOW track AS (PARTITION BY device_id ORDER BY timestamp, camera)
)
SELECT from_camera, to_camera, count(*) AS passages, count(DISTINCT device_id) AS devices,
    quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM steps
WHERE from_camera <> to_camera AND seconds > 0 AND seconds <= 900
GROUP BY ALL
