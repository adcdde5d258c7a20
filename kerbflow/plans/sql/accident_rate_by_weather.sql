-- uses: history, accidents
WITH slotted AS (
    SELECT *, date_trunc('hour', timestamp) AS hour_start, floor(lat * 10) AS area_lat, floor(lon * 10) AS area_lon
    FROM (SELECT * FROM history WHERE valid UNION ALL BY NAME SELECT 'accident' AS feed, * FROM accidents)
    WHERE timestamp IS NOT NULL
), slots AS (
    SELECT hour_start, area_lat, area_lon, if(avg((weather_condition = 'Rain')::INT) > 0.5, 'wet', 'dry') AS sky
    FROM slotted WHERE weather_condition IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(sky, 'unknown') AS weather, hour(hour_start)::INT AS hour_of_day,
    count(*) FILTER (feed = 'accident') AS accidents, count(*) FILTER (feed = 'vehicle') AS readings,
    1000 * accidents / nullif(readings, 0) AS per_thousand
FROM slotted LEFT JOIN slots USING (hour_start, area_lat, area_lon)
WHERE feed IN ('accident', 'vehicle')
GROUP BY 1, 2
