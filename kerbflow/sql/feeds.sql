-- The five feeds, their topics and their declared fields.
SELECT feed, feed || '_data' AS topic, ['id', 'device_id', 'timestamp', 'location'] || own AS fields
FROM (VALUES
    ('vehicle', ['speed', 'direction', 'make', 'model', 'year', 'fuel_type']),
    ('gps', ['speed', 'direction', 'vehicle_type']),
    ('traffic', ['camera_id', 'snapshot']),
    ('weather', ['temperature', 'weather_condition', 'precipitation', 'wind_speed', 'humidity', 'air_quality_index']),
    ('emergency', ['incident_id', 'status', 'type', 'description'])
) AS declared(feed, own)
