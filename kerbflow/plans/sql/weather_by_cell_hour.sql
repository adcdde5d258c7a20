-- uses: history
WITH readings AS (
    SELECT *, floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon,
        date_trunc('hour', timestamp) AS hour_start,
        if(air_quality_index BETWEEN 0 AND 500, air_quality_index, NULL) AS aqi
    FROM history WHERE feed = 'weather' AND valid AND timestamp IS NOT NULL
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY cell_lat, cell_lon, hour_start, weather_condition) AS votes,
        avg(aqi) OVER (PARTITION BY cell_lat, cell_lon ORDER BY hour_start RANGE INTERVAL 7 HOUR PRECEDING) AS aqi_8h
    FROM readings
)
SELECT cell_lat, cell_lon, hour_start, count(*) AS readings,
    avg(temperature) FILTER (temperature BETWEEN 19 AND 35) AS mean_temperature,
    avg(precipitation) FILTER (precipitation BETWEEN 0 AND 25) AS mean_precipitation,
    max(wind_speed) FILTER (wind_speed BETWEEN 0 AND 100) AS max_wind_speed,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity,
    avg(aqi) AS mean_aqi, any_value(aqi_8h) AS mean_aqi_8h,
    first(weather_condition ORDER BY votes DESC, weather_condition)
        FILTER (weather_condition IN ('Cloudy', 'Rain', 'Sunny')) AS weather_condition
FROM compared
GROUP BY cell_lat, cell_lon, hour_start
