-- uses: members
WITH stepped AS (
    SELECT *, offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS step
    FROM topic_messages
)
SELECT topic, partition_no, count(*) AS messages, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) FILTER (step > 1) AS gaps,
    coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing_offsets,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
    count(*) FILTER (ids.text IS NOT NULL AND key IS DISTINCT FROM ids.text) AS miskeyed
FROM stepped LEFT JOIN (SELECT * FROM members WHERE field = 'id') ids USING (topic, partition_no, offset_no)
GROUP BY topic, partition_no
