-- uses: track_points
SELECT a.device_id AS device_a, b.device_id AS device_b, count(*) AS meetings,
    count(DISTINCT date_trunc('minute', a.timestamp)) AS minutes_together,
    min(a.timestamp) AS first_time, max(a.timestamp) AS last_time
FROM track_points a
JOIN track_points b ON b.timestamp BETWEEN a.timestamp - INTERVAL 15 SECOND AND a.timestamp + INTERVAL 15 SECOND
WHERE a.device_id < b.device_id AND 2 * 6371000 * asin(sqrt(
    sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
)) <= 50
GROUP BY ALL
HAVING minutes_together >= 10
