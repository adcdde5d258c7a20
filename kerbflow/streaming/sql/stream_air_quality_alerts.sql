-- uses: received
WITH used AS (
    SELECT DISTINCT id, timestamp, location, lat, lon, air_quality_index AS aqi
    FROM received
    WHERE feed = 'weather' AND on_time AND valid AND id IS NOT NULL AND air_quality_index BETWEEN 0 AND 500
), windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, timestamp) - to_minutes(unnest([0, 10, 20])) AS window_start FROM used
)
SELECT window_start, floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon,
    count(*) AS readings, count(*) FILTER (aqi > 150) AS high_readings, max(aqi) AS max_aqi
FROM windowed
WHERE window_start + INTERVAL 32 MINUTE <= (SELECT max(timestamp) FROM used)
GROUP BY ALL
HAVING high_readings >= 2
