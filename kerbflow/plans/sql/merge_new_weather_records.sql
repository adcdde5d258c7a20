-- uses: decoded
WITH changes AS (
    SELECT id, device_id, timestamp, location, temperature, weather_condition, precipitation, wind_speed,
        humidity, air_quality_index
    FROM decoded
    WHERE feed = 'weather' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_time DESC, partition_no DESC, offset_no DESC) = 1
)
SELECT *, 'kept' AS action FROM weather_history ANTI JOIN changes USING (id)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN weather_history USING (id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN weather_history USING (id)
