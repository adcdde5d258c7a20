-- uses: incidents
WITH RECURSIVE links AS (
    SELECT a.incident_id AS one, b.incident_id AS other
    FROM incidents a
    JOIN incidents b ON a.type = b.type
        AND b.timestamp BETWEEN a.timestamp - INTERVAL 10 MINUTE AND a.timestamp + INTERVAL 10 MINUTE
    WHERE 2 * 6371000 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )) <= 200
), chains AS (
    SELECT one, other FROM links
    UNION SELECT chains.one, links.other FROM chains JOIN links ON links.one = chains.other
)
SELECT one AS incident_id, min(other) AS event_id, count(*) AS event_size, min(timestamp) AS event_start
FROM chains JOIN incidents ON incidents.incident_id = other
GROUP BY one
