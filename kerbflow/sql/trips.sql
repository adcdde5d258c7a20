-- One row per trip.
-- uses: track_points
SELECT device_id, trip_start AS start_time, max(timestamp) AS end_time,
    arg_min(lat, timestamp) AS start_lat, arg_min(lon, timestamp) AS start_lon,
    arg_max(lat, timestamp) AS end_lat, arg_max(lon, timestamp) AS end_lon,
    count(*) AS points,
    coalesce(sum(leg_km) FILTER (timestamp > trip_start AND leg_kmh <= 250), 0) AS distance_km,
    min(timestamp) FILTER (lat >= 15.5980 AND lon >= 107.8584) AS arrived_at
FROM track_points
GROUP BY device_id, trip_start
