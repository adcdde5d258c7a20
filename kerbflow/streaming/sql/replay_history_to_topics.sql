-- uses: history
WITH encoded AS (
    SELECT *, strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS wire_time,
        json_merge_patch('{}', to_json(struct_pack(
            id, device_id, "timestamp" := wire_time, direction, make, model, fuel_type, vehicle_type, camera_id,
            snapshot, weather_condition, incident_id, status, type, description,
            location := if(numbers IS NULL, to_json(location), to_json(numbers)), speed, year,
            temperature, precipitation, wind_speed, humidity, air_quality_index
        )))::VARCHAR AS value
    FROM history
)
SELECT feed || '_data' AS topic, id AS key, value, wire_time, len(json_keys(value))::INT AS field_count
FROM encoded
