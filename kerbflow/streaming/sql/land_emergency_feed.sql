-- uses: decoded
SELECT id, device_id, timestamp, location, incident_id, status, type, description
FROM decoded WHERE feed = 'emergency'
