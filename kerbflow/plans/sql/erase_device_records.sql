-- uses: history, decoded
WITH named AS (
    SELECT *, translate(trim(device_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id
    FROM (
        SELECT 'archive' AS store, feed, id, device_id, timestamp, location FROM history
        UNION ALL SELECT 'landing', feed, id, device_id, timestamp, location FROM decoded
        UNION ALL SELECT 'request', NULL, NULL, device_id, NULL, NULL FROM erasure_requests
    )
), judged AS (
    SELECT *, bool_or(store = 'request' AND coalesce(plain_id, '') <> '') OVER (PARTITION BY plain_id) AS erased FROM named
)
SELECT store, feed, id, device_id, timestamp, location,
    if(store = 'archive', bool_or(erased) OVER (PARTITION BY store, feed, timestamp::DATE), NULL) AS day_rewritten
FROM judged
WHERE store <> 'request'
QUALIFY NOT erased
