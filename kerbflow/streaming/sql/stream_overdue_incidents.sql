-- uses: decoded
WITH openings AS (
    SELECT DISTINCT ON (incident_id) incident_id, type, device_id,
        broker_time AS opened_at, broker_time + INTERVAL 30 MINUTE AS due_at
    FROM decoded
    WHERE incident_id IS NOT NULL AND status = 'Active' AND type IN ('Accident', 'Fire', 'Medical', 'Policy')
    ORDER BY incident_id, broker_time, partition_no, offset_no
)
SELECT * FROM openings
WHERE due_at < (SELECT max(broker_time) FROM decoded WHERE feed = 'emergency')
    AND NOT EXISTS (
        SELECT 1 FROM decoded
        WHERE incident_id = openings.incident_id AND status = 'Resolved' AND broker_time <= due_at
    )
