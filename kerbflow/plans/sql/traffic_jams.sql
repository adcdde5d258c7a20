-- uses: history
WITH RECURSIVE votes AS (
    SELECT {slot: floor(epoch_us(timestamp) / 1800e6)::BIGINT, lat: floor(lat * 100)::INT, lon: floor(lon * 100)::INT} AS box,
        device_id, avg(speed) AS vote
    FROM history
    WHERE feed = 'vehicle' AND valid AND device_id IS NOT NULL AND timestamp IS NOT NULL AND speed BETWEEN 1 AND 250
    GROUP BY 1, 2
), jammed AS (
    SELECT box, count(*) AS voters, sum(vote) AS speeds, any_value(usual) * count(*) AS usual_speeds
    FROM (SELECT *, avg(vote) OVER (PARTITION BY box.lat, box.lon) AS usual FROM votes)
    GROUP BY box
    HAVING voters >= 2 AND speeds < 0.75 * usual_speeds
), chains AS (
    SELECT box, box AS reached FROM jammed
    UNION
    SELECT chains.box, jammed.box
    FROM chains JOIN jammed ON abs(jammed.box.slot - reached.slot) <= 1
        AND abs(jammed.box.lat - reached.lat) <= 1 AND abs(jammed.box.lon - reached.lon) <= 1
)
SELECT origin.lat AS cell_lat, origin.lon AS cell_lon,
    to_timestamp(min(box.slot) * 1800) AS start_time, to_timestamp((max(box.slot) + 1) * 1800) AS end_time,
    count(DISTINCT (box.lat, box.lon)) AS cells, sum(voters)::BIGINT AS passes,
    sum(speeds) / sum(voters) AS mean_speed, sum(speeds) / sum(usual_speeds) AS speed_ratio
FROM jammed JOIN (SELECT box, min(reached) AS origin FROM chains GROUP BY box) USING (box)
GROUP BY origin
