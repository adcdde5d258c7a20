-- The five records of every tick, and whether the tick was taken before its device arrived.
-- uses: ticks
WITH marked AS (
    SELECT *, device_id IS NOT NULL AND timestamp IS NOT NULL
        AND NOT bool_or(arrives) OVER (PARTITION BY device_id ORDER BY timestamp NULLS LAST, tick_id) AS under_way
    FROM ticks
), parts AS (
    SELECT 'vehicle' AS feed, tick_id, location, speed, direction, make, model, year, fuel_type FROM ticks
    UNION ALL BY NAME SELECT 'gps' AS feed, tick_id, gps_speed AS speed, direction, vehicle_type FROM ticks
    UNION ALL BY NAME SELECT 'traffic' AS feed, tick_id, location, camera_id, snapshot FROM ticks
    UNION ALL BY NAME SELECT 'weather' AS feed, tick_id, location, temperature, weather_condition,
        precipitation, wind_speed, humidity, air_quality_index FROM ticks
    UNION ALL BY NAME SELECT 'emergency' AS feed, tick_id, location, incident_id, status, type, description FROM ticks
)
SELECT feed, feed || '_data-' || tick_id AS id, device_id, timestamp, parts.* EXCLUDE (feed, tick_id), under_way
FROM parts JOIN marked USING (tick_id)
