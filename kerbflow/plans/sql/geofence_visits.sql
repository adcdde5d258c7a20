-- uses: track_points, fence_edges
WITH inside AS (
    SELECT fence_id, device_id, timestamp, place, trip_start
    FROM track_points JOIN fence_edges ON lat >= least(a.lat, b.lat) AND lat < greatest(a.lat, b.lat)
    WHERE lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), numbered AS (
    SELECT *, place - row_number() OVER (PARTITION BY fence_id, device_id ORDER BY place) AS stay FROM inside
)
SELECT fence_id, device_id, min(timestamp) AS entered_at, max(timestamp) AS last_inside_at, count(*) AS points
FROM numbered
GROUP BY fence_id, device_id, trip_start, stay
