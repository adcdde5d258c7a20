-- uses: accidents
WITH RECURSIVE hot AS (
    SELECT {lat: floor(lat * 200)::INT, lon: floor(lon * 200)::INT} AS cell, count(*) AS tally
    FROM accidents
    GROUP BY 1
    QUALIFY count(*) * count(*) OVER () >= 1.5 * sum(count(*)) OVER ()
), chains AS (
    SELECT cell, tally, cell AS reached, tally AS reached_tally FROM hot
    UNION
    SELECT chains.cell, chains.tally, hot.cell, hot.tally
    FROM chains JOIN hot ON abs(hot.cell.lat - reached.lat) <= 1 AND abs(hot.cell.lon - reached.lon) <= 1
)
SELECT cell.lat AS cell_lat, cell.lon AS cell_lon, tally AS accidents,
    (min(reached)).lat AS hotspot_lat, (min(reached)).lon AS hotspot_lon,
    count(*) AS hotspot_cells, sum(reached_tally)::BIGINT AS hotspot_accidents
FROM chains
GROUP BY 1, 2, 3
