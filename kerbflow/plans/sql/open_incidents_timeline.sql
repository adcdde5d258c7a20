-- uses: lifecycles
SELECT change_time,
    (SELECT count(*) FROM lifecycles WHERE opened_at = change_time) AS opened,
    (SELECT count(*) FROM lifecycles WHERE closed_at = change_time) AS closed,
    (SELECT count(*) FROM lifecycles WHERE opened_at <= change_time AND (closed_at <= change_time) IS NOT true)
        AS open_after
FROM (SELECT opened_at AS change_time FROM lifecycles UNION SELECT closed_at FROM lifecycles)
WHERE change_time IS NOT NULL
