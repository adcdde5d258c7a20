-- Every window of 35 words spelt out and counted.
WITH words AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN array_to_string(list(word) OVER ahead, ' ') END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) AS times FROM windows
), marked AS (
    SELECT *, max(times) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
