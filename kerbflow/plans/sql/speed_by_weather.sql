WITH reports AS (
    SELECT device_id, timestamp, min(lower(trim(weather_condition, ' '))) AS condition
    FROM weather_history
    WHERE timestamp IS NOT NULL AND lower(trim(weather_condition, ' ')) IN ('sunny', 'cloudy', 'rain')
    GROUP BY ALL
)
SELECT if(vehicle.timestamp <= reports.timestamp + INTERVAL 10 MINUTE, condition, 'unknown') AS weather_condition,
    hour(vehicle.timestamp)::INT AS hour_of_day, count(*) AS readings, count(DISTINCT vehicle.device_id) AS devices,
    avg(speed) AS mean_speed, max(speed) AS max_speed
FROM vehicle_history vehicle
ASOF LEFT JOIN reports ON vehicle.device_id = reports.device_id AND vehicle.timestamp >= reports.timestamp
WHERE vehicle.device_id IS NOT NULL AND vehicle.timestamp IS NOT NULL AND speed BETWEEN 0 AND 250
GROUP BY ALL
