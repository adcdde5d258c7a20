-- uses: received
SELECT device_id, timestamp, id, lat, lon, speed, direction,
    min(timestamp) OVER (PARTITION BY device_id) AS first_seen, count(*) OVER (PARTITION BY device_id) AS messages
FROM received
WHERE feed = 'vehicle' AND valid AND device_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY timestamp DESC, broker_time DESC, partition_no DESC, offset_no DESC
) = 1
