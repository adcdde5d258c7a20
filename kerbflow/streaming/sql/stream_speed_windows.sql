-- uses: received
WITH used AS (SELECT * FROM received WHERE feed = 'vehicle' AND on_time AND valid AND speed BETWEEN 0 AND 250)
SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
    floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon,
    count(*) AS readings, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM used
WHERE window_start + INTERVAL 7 MINUTE <= (SELECT max(timestamp) FROM used)
GROUP BY ALL
