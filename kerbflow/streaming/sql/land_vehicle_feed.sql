-- uses: decoded
SELECT id, device_id, timestamp, location, speed, direction, make, model, year, fuel_type
FROM decoded WHERE feed = 'vehicle'
