-- uses: decoded
WITH measured AS (
    SELECT topic, device_id, greatest(0, max(epoch_us(timestamp)) OVER (
        PARTITION BY topic ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(timestamp)) AS lateness
    FROM decoded WHERE timestamp IS NOT NULL
)
SELECT topic, delay_minutes, count(*) AS records,
    count(*) FILTER (lateness > delay_minutes * 60e6) AS late_records,
    count(DISTINCT device_id) FILTER (lateness > delay_minutes * 60e6) AS late_devices,
    max(lateness) AS max_late_micros
FROM (SELECT *, unnest([2, 10, 60, 1440]) AS delay_minutes FROM measured)
GROUP BY ALL
