-- uses: history
WITH readings AS (
    SELECT floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon,
        hour(timestamp)::INT AS hour_of_day, device_id, speed
    FROM history WHERE feed = 'vehicle' AND valid AND timestamp IS NOT NULL AND speed BETWEEN 1 AND 250
), cells AS (
    SELECT cell_lat, cell_lon, quantile_cont(speed, 0.85) AS free_flow_speed FROM readings GROUP BY ALL
)
SELECT cell_lat, cell_lon, hour_of_day, count(*) AS readings, count(DISTINCT device_id) AS devices,
    quantile_cont(speed, 0.5) AS median_speed, free_flow_speed, median_speed / free_flow_speed AS speed_ratio
FROM readings JOIN cells USING (cell_lat, cell_lon)
GROUP BY cell_lat, cell_lon, hour_of_day, free_flow_speed
