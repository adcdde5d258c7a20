-- uses: feeds, payloads, members, decoded
WITH misfits AS (
    SELECT DISTINCT topic, partition_no, offset_no, true AS has_misfit
    FROM members JOIN feeds USING (topic)
    WHERE list_contains(fields, field) AND kind <> 'NULL' AND NOT fits
)
SELECT topic, partition_no, offset_no, CASE
        WHEN feed IS NULL THEN 'unknown_topic'
        WHEN coalesce(octet_length(payloads.value), 0) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'not_object'
        WHEN has_misfit THEN 'bad_field'
        WHEN id IS NULL OR device_id IS NULL OR timestamp IS NULL THEN 'missing_field'
        ELSE 'ok'
    END AS verdict, id
FROM payloads
LEFT JOIN decoded USING (topic, partition_no, offset_no)
LEFT JOIN misfits USING (topic, partition_no, offset_no)
