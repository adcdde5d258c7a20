-- uses: feeds, history
WITH checked AS (
    SELECT feed,
        trim(COLUMNS([
            'id', 'device_id', 'direction', 'make', 'model', 'fuel_type', 'vehicle_type', 'camera_id', 'snapshot',
            'incident_id', 'description'
        ]), ' ') <> '',
        year(timestamp) = 2025 AS timestamp,
        CASE WHEN location IS NOT NULL THEN valid END AS location,
        speed BETWEEN 0 AND 250 AS speed,
        year BETWEEN 1900 AND 2100 AS year,
        temperature BETWEEN 19 AND 35 AS temperature,
        precipitation BETWEEN 0 AND 25 AS precipitation,
        wind_speed BETWEEN 0 AND 100 AS wind_speed,
        humidity BETWEEN 0 AND 100 AS humidity,
        air_quality_index BETWEEN 0 AND 500 AS air_quality_index,
        weather_condition IN ('Sunny', 'Cloudy', 'Rain') AS weather_condition,
        status IN ('Active', 'Resolved') AS status,
        type IN ('Accident', 'Fire', 'Medical', 'Policy', 'None') AS type
    FROM history
), verdicts AS (
    SELECT *, true AS is_record
    FROM checked UNPIVOT INCLUDE NULLS (expected FOR column_name IN (COLUMNS(* EXCLUDE (feed))))
)
SELECT feed, column_name, count(is_record) AS records, count(is_record) - count(expected) AS "nulls",
    count(*) FILTER (NOT expected) AS unexpected
FROM (SELECT feed, unnest(fields) AS column_name FROM feeds)
LEFT JOIN verdicts USING (feed, column_name)
GROUP BY ALL
