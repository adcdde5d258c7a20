-- uses: history, incidents
WITH nearby AS (
    SELECT a.incident_id, b.device_id, b.speed, b.timestamp <= a.timestamp AS is_before
    FROM incidents a
    JOIN history b ON b.timestamp BETWEEN a.timestamp - INTERVAL 10 MINUTE AND a.timestamp + INTERVAL 10 MINUTE
    WHERE b.feed = 'vehicle' AND b.device_id IS NOT NULL AND b.speed BETWEEN 0 AND 250
        AND if(b.valid, 2 * 6371000 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )), NULL) <= 300
)
SELECT incident_id, type, timestamp AS incident_time, count(DISTINCT device_id) AS devices,
    count(*) FILTER (is_before) AS readings_before, avg(speed) FILTER (is_before) AS mean_speed_before,
    count(*) FILTER (NOT is_before) AS readings_after, avg(speed) FILTER (NOT is_before) AS mean_speed_after
FROM incidents LEFT JOIN nearby USING (incident_id)
GROUP BY ALL
