-- uses: received
WITH used AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS previous_time
    FROM received WHERE feed = 'vehicle' AND on_time AND device_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (timestamp > previous_time + INTERVAL 15 MINUTE)
        OVER (PARTITION BY device_id ORDER BY timestamp) AS session
    FROM used
)
SELECT device_id, min(timestamp) AS start_time, max(timestamp) AS last_time, count(*) AS readings,
    max(speed) FILTER (speed BETWEEN 0 AND 250) AS max_speed
FROM numbered
GROUP BY device_id, session
HAVING last_time + INTERVAL 17 MINUTE <= (SELECT date_trunc('millisecond', max(timestamp)) FROM used)
