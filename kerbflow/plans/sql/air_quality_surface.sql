-- uses: history
WITH measured AS (
    SELECT timestamp::DATE AS day, floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon,
        count(*) AS readings, avg(air_quality_index) AS aqi
    FROM history WHERE valid AND timestamp IS NOT NULL AND air_quality_index BETWEEN 0 AND 500
    GROUP BY ALL
), estimated AS (
    SELECT day, (cell_lat + north)::INT AS cell_lat, (cell_lon + east)::INT AS cell_lon, 0 AS readings,
        sum(aqi / (north ^ 2 + east ^ 2)) / sum(1 / (north ^ 2 + east ^ 2)) AS aqi
    FROM (SELECT *, unnest(range(-3, 4)) AS east FROM (SELECT *, unnest(range(-3, 4)) AS north FROM measured))
    WHERE north ^ 2 + east ^ 2 BETWEEN 1 AND 9
    GROUP BY ALL
)
SELECT * FROM measured
UNION ALL SELECT * FROM estimated ANTI JOIN measured USING (day, cell_lat, cell_lon)
