WITH cleaned AS (
    SELECT device_id, timestamp, speed,
        coalesce(nullif(lower(trim(COLUMNS(['fuel_type', 'make', 'model']), ' ')), ''), 'unknown')
    FROM vehicle_history WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT (3 - grouping(fuel_type) - grouping(make) - grouping(model))::INT AS depth, fuel_type, make, model,
    count(*) AS readings, count(DISTINCT device_id) AS devices,
    count(DISTINCT (device_id, timestamp::DATE)) AS device_days,
    avg(speed) FILTER (speed BETWEEN 0 AND 250) AS mean_speed
FROM cleaned
GROUP BY ROLLUP (fuel_type, make, model)
