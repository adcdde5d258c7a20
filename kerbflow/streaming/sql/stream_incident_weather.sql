-- uses: decoded
SELECT report.partition_no, report.offset_no, report.incident_id, report.device_id, report.timestamp,
    weather.timestamp AS weather_time, weather.weather_condition, weather.precipitation, weather.wind_speed
FROM decoded report
LEFT JOIN (SELECT * FROM decoded WHERE feed = 'weather') weather
    ON weather.device_id = report.device_id
    AND weather.timestamp BETWEEN report.timestamp - INTERVAL 10 MINUTE AND report.timestamp
WHERE report.status = 'Active' AND report.type IN ('Accident', 'Fire', 'Medical', 'Policy')
QUALIFY row_number() OVER (
    PARTITION BY report.partition_no, report.offset_no
    ORDER BY weather.timestamp DESC, weather.broker_time DESC, weather.partition_no DESC, weather.offset_no DESC
) = 1
