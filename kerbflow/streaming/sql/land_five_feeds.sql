-- uses: decoded
SELECT feed, id, device_id, timestamp, location FROM decoded
