WITH instants AS (
    SELECT device_id, timestamp, max(speed) < 1 AS stopped
    FROM vehicle_history
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND speed BETWEEN 0 AND 250
    GROUP BY ALL
), linked AS (
    SELECT *,
        lag(stopped) OVER track AND timestamp <= lag(timestamp) OVER track + INTERVAL 5 MINUTE AS extends,
        min(timestamp) FILTER (NOT stopped) OVER (PARTITION BY device_id ORDER BY timestamp DESC) AS moved_at
    FROM instants
    WINDOW track AS (PARTITION BY device_id ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (extends IS NOT true) OVER (PARTITION BY device_id ORDER BY timestamp) AS episode
    FROM linked WHERE stopped
)
SELECT device_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS instants,
    min(moved_at) AS moved_at
FROM numbered
GROUP BY device_id, episode
HAVING end_time >= start_time + INTERVAL 3 MINUTE
