-- The message of every tick record. Merging into an empty object leaves null fields out.
-- uses: tick_records
WITH encoded AS (
    SELECT *, strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS wire_time,
        json_merge_patch('{}', to_json(struct_pack(
            id, device_id, "timestamp" := wire_time, direction, make, model, fuel_type, vehicle_type, camera_id,
            snapshot, weather_condition, incident_id, status, type, description, location, speed, year,
            temperature, precipitation, wind_speed, humidity, air_quality_index
        )))::VARCHAR AS value
    FROM tick_records
)
SELECT feed || '_data' AS topic, id AS key, value, device_id, wire_time,
    len(json_keys(value))::INT AS field_count, under_way
FROM encoded
