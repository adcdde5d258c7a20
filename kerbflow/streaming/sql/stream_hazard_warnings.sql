-- uses: received
WITH reports AS (
    SELECT * FROM received WHERE feed = 'emergency' AND on_time AND incident_id IS NOT NULL
), hazards AS (
    SELECT incident_id, timestamp, lat, lon, least(timestamp + INTERVAL 30 MINUTE, (
        SELECT min(later.timestamp) FROM reports later
        WHERE later.incident_id = report.incident_id AND later.status = 'Resolved' AND later.timestamp >= report.timestamp
    )) AS ends_at
    FROM reports report
    WHERE valid AND status = 'Active' AND type IN ('Accident', 'Fire', 'Medical', 'Policy')
), pairs AS (
    SELECT b.partition_no, b.offset_no, b.device_id, b.timestamp, a.incident_id, 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) AS distance
    FROM hazards a JOIN received b ON b.timestamp >= a.timestamp AND b.timestamp < a.ends_at
    WHERE b.feed = 'vehicle' AND b.on_time AND b.valid AND b.device_id IS NOT NULL
)
SELECT DISTINCT ON (partition_no, offset_no) * EXCLUDE (distance), round(distance)::INT AS metres
FROM pairs WHERE distance <= 500
ORDER BY partition_no, offset_no, metres, incident_id
