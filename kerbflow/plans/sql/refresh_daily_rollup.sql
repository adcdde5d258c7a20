-- uses: decoded
WITH readings AS (
    SELECT device_id, timestamp, speed, bool_and(is_later) AS is_new
    FROM (
        SELECT device_id, timestamp, speed, false AS is_later FROM vehicle_history
        UNION ALL SELECT device_id, timestamp, speed, true FROM decoded WHERE feed = 'vehicle'
    )
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND speed BETWEEN 0 AND 250
    GROUP BY ALL
)
SELECT device_id, timestamp::DATE AS day, count(*) AS readings, avg(speed) AS mean_speed,
    max(speed) AS max_speed, bool_or(is_new) AS changed
FROM readings
GROUP BY ALL
