-- The five landed tables stacked, with their positions.
SELECT *,
    CASE WHEN try(json_type(location) = 'ARRAY'
        AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(location, '$[*]')))
        THEN location::JSON::DOUBLE[] END AS numbers,
    numbers[1] AS lat,
    numbers[2] AS lon,
    coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS valid
FROM (
    SELECT 'vehicle' AS feed, * FROM vehicle_history
    UNION ALL BY NAME SELECT 'gps' AS feed, * FROM gps_history
    UNION ALL BY NAME SELECT 'traffic' AS feed, * FROM traffic_history
    UNION ALL BY NAME SELECT 'weather' AS feed, * FROM weather_history
    UNION ALL BY NAME SELECT 'emergency' AS feed, * FROM emergency_history
)
