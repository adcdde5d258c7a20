-- uses: decoded
SELECT feed, broker_time::DATE AS broker_day, count(*) AS records, count(*) FILTER (undecoded) AS undecoded,
    count(DISTINCT id) AS distinct_ids, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM decoded
GROUP BY ALL
