-- One record per message of a feed topic. Fields that the feed doesn't declare are null.
-- uses: feeds, members
WITH records AS (
    SELECT topic, partition_no, offset_no, map(list(field), list(text)) AS sent
    FROM members JOIN feeds USING (topic)
    WHERE fits AND kind <> 'NULL' AND list_contains(fields, field)
    GROUP BY ALL
)
SELECT feed, topic, partition_no, offset_no, broker_time, value, sent IS NULL AS undecoded,
    sent['id'] AS id, sent['device_id'] AS device_id, sent['timestamp']::TIMESTAMPTZ AS timestamp,
    sent['location'] AS location, sent['speed']::DOUBLE AS speed, sent['direction'] AS direction,
    sent['make'] AS make, sent['model'] AS model, sent['year']::INT AS year, sent['fuel_type'] AS fuel_type,
    sent['vehicle_type'] AS vehicle_type, sent['camera_id'] AS camera_id, sent['snapshot'] AS snapshot,
    sent['temperature']::DOUBLE AS temperature, sent['weather_condition'] AS weather_condition,
    sent['precipitation']::DOUBLE AS precipitation, sent['wind_speed']::DOUBLE AS wind_speed,
    sent['humidity']::INT AS humidity, sent['air_quality_index']::DOUBLE AS air_quality_index,
    sent['incident_id'] AS incident_id, sent['status'] AS status, sent['type'] AS type,
    sent['description'] AS description
FROM topic_messages
JOIN feeds USING (topic)
LEFT JOIN records USING (topic, partition_no, offset_no)
