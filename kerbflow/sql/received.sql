-- Decoded records with their position, and whether they reached the broker on time.
-- uses: decoded
SELECT *,
    CASE WHEN try(json_type(location) = 'ARRAY'
        AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(location, '$[*]')))
        THEN location::JSON::DOUBLE[] END AS numbers,
    numbers[1] AS lat,
    numbers[2] AS lon,
    coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS valid,
    timestamp <= broker_time AND broker_time < timestamp + INTERVAL 2 MINUTE AS on_time
FROM decoded
