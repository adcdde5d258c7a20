-- Lines compared as text, not by hash.
WITH lines AS (
    SELECT doc_id, place, line,
        translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normalised
    FROM (
        SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT normalised, max(doc_id) AS keeper FROM lines WHERE length(normalised) >= 20
    GROUP BY normalised HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR doc_id = keeper), ''))
        AS kept_sha256
FROM lines LEFT JOIN boilerplate USING (normalised)
GROUP BY doc_id
