-- uses: trips
WITH blurred AS (
    SELECT device_id, start_time, hours, {
        cells_per_degree: per_degree, hours: hours,
        period_start: to_timestamp(floor(epoch_us(start_time) / (hours * 3600e6)) * hours * 3600),
        from_lat: floor(start_lat * per_degree)::INT, from_lon: floor(start_lon * per_degree)::INT,
        to_lat: floor(end_lat * per_degree)::INT, to_lon: floor(end_lon * per_degree)::INT
    } AS flow
    FROM (SELECT *, unnest([100, 20, 10]) AS per_degree, unnest([1, 3, 24]) AS hours FROM trips WHERE points > 1)
), fine AS (
    SELECT * FROM blurred
    WHERE hours = 1 QUALIFY count(DISTINCT nullif(lower(trim(device_id)), '')) OVER (PARTITION BY flow) >= 3
), medium AS (
    SELECT * FROM blurred ANTI JOIN fine USING (device_id, start_time)
    WHERE hours = 3 QUALIFY count(DISTINCT nullif(lower(trim(device_id)), '')) OVER (PARTITION BY flow) >= 3
), coarse AS (
    SELECT * FROM blurred ANTI JOIN (FROM fine UNION ALL FROM medium) USING (device_id, start_time)
    WHERE hours = 24 QUALIFY count(DISTINCT nullif(lower(trim(device_id)), '')) OVER (PARTITION BY flow) >= 3
), counted AS (
    SELECT flow, count(*) AS trips, count(DISTINCT nullif(lower(trim(device_id)), '')) AS devices
    FROM trips LEFT JOIN (FROM fine UNION ALL FROM medium UNION ALL FROM coarse) USING (device_id, start_time)
    WHERE points > 1
    GROUP BY flow
)
SELECT flow.*, trips, devices FROM counted
