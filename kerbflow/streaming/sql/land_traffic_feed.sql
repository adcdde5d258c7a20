-- uses: decoded
SELECT id, device_id, timestamp, location, camera_id, snapshot
FROM decoded WHERE feed = 'traffic'
