WITH versions AS (SELECT *, count(*) AS repeats FROM vehicle_history WHERE id IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (repeats),
    (sum(repeats) OVER (PARTITION BY id))::BIGINT AS copies, count(*) OVER (PARTITION BY id) AS versions
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY timestamp DESC NULLS LAST, device_id DESC NULLS LAST, location DESC NULLS LAST,
        speed DESC NULLS LAST, direction DESC NULLS LAST, make DESC NULLS LAST, model DESC NULLS LAST,
        year DESC NULLS LAST, fuel_type DESC NULLS LAST
) = 1
