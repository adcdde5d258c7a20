-- uses: track_points
SELECT device_id, timestamp, lat, lon, leg_kmh AS kmh_in,
    lead(leg_kmh) OVER (PARTITION BY device_id ORDER BY timestamp) AS kmh_out
FROM track_points
QUALIFY kmh_in > 250 AND kmh_out > 250
