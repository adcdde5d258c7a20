-- The edges, from corner a to corner b, of the fences that are proper polygons.
SELECT fence_id, speed_limit, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
FROM geofences
WHERE len(ring) >= 3
    AND len([corner FOR corner IN ring IF isfinite(corner.lat) AND isfinite(corner.lon)]) = len(ring)
