-- uses: decoded
SELECT id, device_id, timestamp, location, temperature, weather_condition, precipitation, wind_speed,
    humidity, air_quality_index
FROM decoded WHERE feed = 'weather'
