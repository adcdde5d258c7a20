-- uses: decoded
SELECT feed, id, device_id, timestamp, partition_no, offset_no
FROM decoded
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY broker_time, partition_no, offset_no) = 1
