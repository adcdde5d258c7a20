-- uses: history, fence_edges
WITH liable AS (
    SELECT DISTINCT device_id, timestamp, lat, lon, lower(trim(fuel_type)) AS fuel, year
    FROM history
    WHERE valid AND device_id IS NOT NULL AND timestamp IS NOT NULL AND year >= 1900
        AND (fuel = 'petrol' AND year < 2017 OR fuel = 'diesel' AND year < 2022)
), inside AS (
    SELECT fence_id, liable.*
    FROM liable JOIN fence_edges ON lat >= least(a.lat, b.lat) AND lat < greatest(a.lat, b.lat)
    WHERE lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
        AND fence_id IN (SELECT fence_id FROM geofences WHERE kind = 'low_emission')
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), charges AS (
    SELECT fence_id, timestamp::DATE AS day, device_id, first(fuel ORDER BY timestamp, fuel, year) AS fuel_type,
        first(year ORDER BY timestamp, fuel, year) AS year, min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM inside
    GROUP BY ALL
    HAVING count(DISTINCT timestamp) > 1
)
SELECT *, (
    SELECT count(DISTINCT (lower(trim(sent.fuel_type)), sent.year)) > 1 FROM vehicle_history sent
    WHERE sent.device_id = charges.device_id AND sent.timestamp::DATE = charges.day
        AND trim(sent.fuel_type) <> '' AND sent.year BETWEEN 1900 AND 2100
) AS attributes_conflict
FROM charges
