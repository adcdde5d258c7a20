-- uses: tick_records
SELECT feed, id, device_id, timestamp, location[1] AS lat, location[2] AS lon,
    * EXCLUDE (feed, id, device_id, timestamp, location, under_way)
FROM tick_records WHERE under_way
