-- uses: history
SELECT id, device_id, timestamp, lat, lon, speed
FROM history
WHERE feed = 'vehicle' AND device_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY count(*) FILTER (lat >= 15.5980 AND lon >= 107.8584) OVER (PARTITION BY device_id ORDER BY timestamp) = 0
