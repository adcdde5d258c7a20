-- uses: trips
SELECT floor(start_lat * 100)::INT AS from_lat, floor(start_lon * 100)::INT AS from_lon,
    floor(end_lat * 100)::INT AS to_lat, floor(end_lon * 100)::INT AS to_lon,
    count(*) AS trips, count(DISTINCT device_id) AS devices,
    quantile_cont((epoch_us(end_time) - epoch_us(start_time)) / 1e6, 0.5) AS median_seconds
FROM trips
WHERE points >= 2
GROUP BY ALL
