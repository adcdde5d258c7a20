-- uses: decoded
SELECT id, device_id, timestamp, location, speed, direction, vehicle_type
FROM decoded WHERE feed = 'gps'
