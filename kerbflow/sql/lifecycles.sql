-- When each incident opened and closed, and whether it reopened.
WITH reports AS (
    SELECT * FROM emergency_history
    WHERE incident_id IS NOT NULL AND timestamp IS NOT NULL AND type IN ('Accident', 'Fire', 'Medical', 'Policy')
), openings AS (
    SELECT DISTINCT ON (incident_id) incident_id, type, timestamp AS opened_at
    FROM reports WHERE status = 'Active' ORDER BY incident_id, timestamp, type
), closings AS (
    SELECT *, (
        SELECT min(timestamp) FROM reports
        WHERE incident_id = openings.incident_id AND status = 'Resolved' AND timestamp >= opened_at
    ) AS closed_at
    FROM openings
)
SELECT *, EXISTS (
    SELECT 1 FROM reports WHERE incident_id = closings.incident_id AND status = 'Active' AND timestamp > closed_at
) AS reopened
FROM closings
