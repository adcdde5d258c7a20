-- uses: received
SELECT device_id, timestamp, vehicle.id AS vehicle_id, gps.id AS gps_id, vehicle.location,
    vehicle.speed AS vehicle_speed, gps.speed AS gps_speed, gps.vehicle_type
FROM received vehicle JOIN received gps USING (device_id, timestamp)
WHERE vehicle.feed = 'vehicle' AND vehicle.on_time AND gps.feed = 'gps' AND gps.on_time
