-- uses: decoded
WITH reports AS (
    SELECT incident_id, timestamp, status, type, description FROM emergency_history
    UNION ALL SELECT incident_id, timestamp, status, type, description FROM decoded
)
SELECT incident_id, min(timestamp) OVER (PARTITION BY incident_id) AS first_time, timestamp AS last_time,
    status, type, description, bool_or(status = 'Resolved') OVER (PARTITION BY incident_id) AS ever_resolved
FROM reports
WHERE incident_id IS NOT NULL AND timestamp IS NOT NULL AND status IN ('Active', 'Resolved')
QUALIFY row_number() OVER (
    PARTITION BY incident_id
    ORDER BY timestamp DESC, status = 'Resolved' DESC, type DESC NULLS LAST, description DESC NULLS LAST
) = 1
