-- uses: history
SELECT feed, id, device_id, timestamp, lat, lon, valid FROM history
