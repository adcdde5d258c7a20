-- uses: feeds, decoded
SELECT feed,
    count(offset_no) AS messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
    count(offset_no) FILTER (undecoded) AS undecoded,
    count(offset_no) FILTER (timestamp IS NULL) AS without_time,
    date_trunc('millisecond', max(timestamp)) - INTERVAL 2 MINUTE AS watermark
FROM feeds LEFT JOIN decoded USING (feed)
GROUP BY feed
