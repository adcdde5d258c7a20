-- The waiting ticks with their position and whether it is at the destination.
SELECT *, location[1] AS lat, location[2] AS lon,
    coalesce(lat >= 15.5980 AND lon >= 107.8584 AND NOT isnan(lat) AND NOT isnan(lon), false) AS arrives
FROM vehicle_ticks
