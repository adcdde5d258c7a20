-- uses: history
WITH parts AS (
    SELECT * REPLACE (if(feed = 'vehicle', location, NULL) AS location)
    FROM history WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
), chosen AS (
    SELECT *, count(*) OVER (PARTITION BY feed, device_id, timestamp) AS copies
    FROM parts
    QUALIFY row_number() OVER (
        PARTITION BY feed, device_id, timestamp
        ORDER BY location DESC NULLS LAST, speed DESC NULLS LAST, vehicle_type DESC NULLS LAST,
            camera_id DESC NULLS LAST, temperature DESC NULLS LAST, weather_condition DESC NULLS LAST,
            air_quality_index DESC NULLS LAST, incident_id DESC NULLS LAST, status DESC NULLS LAST,
            type DESC NULLS LAST
    ) = 1
)
SELECT device_id, timestamp,
    max(if(feed = 'vehicle', copies, 0)) AS vehicle_rows, max(if(feed = 'gps', copies, 0)) AS gps_rows,
    max(if(feed = 'traffic', copies, 0)) AS traffic_rows, max(if(feed = 'weather', copies, 0)) AS weather_rows,
    max(if(feed = 'emergency', copies, 0)) AS emergency_rows,
    any_value(location) AS location,
    any_value(speed) FILTER (feed = 'vehicle') AS speed, any_value(speed) FILTER (feed = 'gps') AS gps_speed,
    any_value(COLUMNS([
        'vehicle_type', 'camera_id', 'temperature', 'weather_condition', 'air_quality_index', 'incident_id',
        'status', 'type'
    ]))
FROM chosen
GROUP BY device_id, timestamp
