SELECT id, device_id, timestamp, location, camera_id, sha256(content) AS snapshot_hash,
    strlen(content) AS snapshot_bytes, nullif(count(content) OVER (PARTITION BY content), 0) AS uses
FROM (SELECT *, nullif(snapshot, '') AS content FROM traffic_history)
