-- uses: feeds, members
SELECT topic, field,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind) END AS json_type,
    list_contains(fields, field) AS declared,
    count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM members JOIN feeds USING (topic)
GROUP BY ALL
