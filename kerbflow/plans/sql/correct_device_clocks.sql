-- uses: decoded
WITH lags AS (
    SELECT *, broker_time::DATE AS broker_day, epoch_us(broker_time) - epoch_us(timestamp) AS lag FROM decoded
), clocks AS (
    SELECT device_id, broker_day, ceil(-quantile_cont(lag, 0.25) / 1e6)::BIGINT AS ahead
    FROM lags WHERE abs(lag) <= 86400e6 GROUP BY ALL
), judged AS (
    SELECT *, greatest(ahead, 0) AS ahead_seconds, lag + ahead_seconds * 1e6 BETWEEN -1e6 AND 30 * 86400e6 AS credible
    FROM lags LEFT JOIN clocks USING (device_id, broker_day)
)
SELECT topic, partition_no, offset_no, broker_time, device_id, timestamp, ahead_seconds,
    if(credible, timestamp - to_seconds(ahead_seconds), broker_time) AS corrected_time,
    if(credible, if(ahead_seconds > 0, 'shifted', 'none'), 'replaced') AS correction
FROM judged
