-- uses: received, fence_edges
WITH inside AS (
    SELECT partition_no, offset_no, device_id, timestamp, speed, fence_id, speed_limit
    FROM received JOIN fence_edges ON lat >= least(a.lat, b.lat) AND lat < greatest(a.lat, b.lat)
    WHERE feed = 'vehicle' AND valid AND speed BETWEEN 0 AND 250 AND isfinite(speed_limit)
        AND lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT * FROM inside
QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no ORDER BY speed_limit, fence_id) = 1
    AND speed > speed_limit
