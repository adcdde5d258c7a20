-- uses: track_points
SELECT gps.id, gps.device_id, gps.timestamp, gps.speed, known.lat, known.lon, known.timestamp AS position_time
FROM (SELECT *, row_number() OVER () AS row_no FROM gps_history) gps
LEFT JOIN track_points known
    ON known.device_id = gps.device_id AND known.timestamp BETWEEN gps.timestamp - INTERVAL 2 MINUTE AND gps.timestamp
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY known.timestamp DESC) = 1
