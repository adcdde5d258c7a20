WITH frames AS (
    SELECT camera_id, timestamp, min(snapshot) AS image
    FROM traffic_history WHERE timestamp IS NOT NULL AND camera_id <> '' AND snapshot <> ''
    GROUP BY ALL
), numbered AS (
    SELECT *, timestamp = max(timestamp) OVER (PARTITION BY camera_id) AS is_last,
        row_number() OVER (PARTITION BY camera_id ORDER BY timestamp)
            - row_number() OVER (PARTITION BY camera_id, image ORDER BY timestamp) AS run
    FROM frames
)
SELECT camera_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS frames,
    bool_or(is_last) AS ongoing
FROM numbered
GROUP BY camera_id, image, run
HAVING count(*) >= 3
