WITH vehicle AS (
    SELECT device_id, timestamp, max(speed) AS own FROM vehicle_history WHERE speed BETWEEN 0 AND 250 GROUP BY ALL
), gps AS (
    SELECT device_id, timestamp, max(speed) AS measured FROM gps_history WHERE speed BETWEEN 0 AND 250 GROUP BY ALL
)
SELECT device_id, count(own + measured) AS pairs,
    count(*) FILTER (measured IS NULL) AS vehicle_only, count(*) FILTER (own IS NULL) AS gps_only,
    avg(own) FILTER (measured IS NOT NULL) AS mean_vehicle_speed,
    avg(measured) FILTER (own IS NOT NULL) AS mean_gps_speed,
    avg(abs(own - measured)) AS mean_abs_diff, max(abs(own - measured)) AS max_abs_diff
FROM vehicle FULL JOIN gps USING (device_id, timestamp)
WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
