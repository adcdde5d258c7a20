-- uses: ticks
SELECT tick_id, device_id, timestamp, lat, lon
FROM ticks
WHERE device_id IS NOT NULL
QUALIFY NOT bool_or(arrives) OVER (PARTITION BY device_id ORDER BY tick_id)
