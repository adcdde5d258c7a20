-- uses: history, incidents
WITH records AS (
    SELECT DISTINCT id, camera_id, timestamp, lat, lon
    FROM history WHERE valid AND id IS NOT NULL AND camera_id IS NOT NULL
), candidates AS (
    SELECT a.incident_id, b.id AS record_id, b.camera_id, b.timestamp AS snapshot_time,
        2 * 6371000 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) AS distance
    FROM incidents a
    JOIN records b ON b.timestamp BETWEEN a.timestamp - INTERVAL 2 MINUTE AND a.timestamp + INTERVAL 2 MINUTE
)
SELECT incident_id,
    (row_number() OVER (PARTITION BY incident_id ORDER BY round(distance), snapshot_time, record_id, camera_id))::INT
        AS nearness,
    record_id, camera_id, snapshot_time, round(distance)::INT AS metres
FROM candidates
WHERE distance <= 500
QUALIFY nearness <= 3
