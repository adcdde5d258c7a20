WITH cleaned AS (
    SELECT device_id, timestamp, struct_pack(
        make := lower(trim(make, ' ')), model := lower(trim(model, ' ')), year,
        fuel_type := lower(trim(fuel_type, ' '))
    ) AS vehicle
    FROM vehicle_history
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND year BETWEEN 1900 AND 2100
), instants AS (
    SELECT device_id, timestamp, min(vehicle) AS vehicle
    FROM cleaned WHERE vehicle.make <> '' AND vehicle.model <> '' AND vehicle.fuel_type <> ''
    GROUP BY ALL
), changes AS (
    SELECT * FROM instants
    QUALIFY vehicle IS DISTINCT FROM lag(vehicle) OVER (PARTITION BY device_id ORDER BY timestamp)
)
SELECT device_id, row_number() OVER track AS version, timestamp AS valid_from,
    lead(timestamp) OVER track AS valid_to, vehicle.*
FROM changes
WINDOW track AS (PARTITION BY device_id ORDER BY timestamp)
