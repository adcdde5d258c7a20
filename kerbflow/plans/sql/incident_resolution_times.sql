-- uses: lifecycles
SELECT opened_at::DATE AS day, type, count(*) AS incidents, count(closed_at) AS resolved,
    count(*) FILTER (reopened) AS reopened,
    quantile_cont((epoch_us(closed_at) - epoch_us(opened_at)) / 1e6, 0.5) AS median_seconds,
    quantile_cont((epoch_us(closed_at) - epoch_us(opened_at)) / 1e6, 0.9) AS p90_seconds
FROM lifecycles
GROUP BY ALL
