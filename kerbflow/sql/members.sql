-- The top-level members of each payload; of a repeated name, the last.
-- uses: payloads
WITH listed AS (
    SELECT topic, partition_no, offset_no, broker_time,
        unnest(json_keys(payload)) AS field,
        unnest(json_type(payload, '$.*')) AS kind,
        unnest(json_extract_string(payload, '$.*')) AS text,
        generate_subscripts(json_keys(payload), 1) AS place
    FROM payloads
)
SELECT *, CASE
    WHEN field IN ('year', 'humidity') THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INT) IS NOT NULL
    WHEN field IN ('speed', 'temperature', 'precipitation', 'wind_speed', 'air_quality_index')
        THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    WHEN field = 'timestamp' THEN text LIKE '____-__-_____:__%' AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
    ELSE true
END AS fits
FROM listed
QUALIFY place = max(place) OVER (PARTITION BY topic, partition_no, offset_no, field)
