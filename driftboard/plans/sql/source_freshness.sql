WITH loads AS (SELECT DISTINCT loaded_at::TIMESTAMP AS loaded_at FROM warehouse_raw),
checks AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(loaded_at)) + INTERVAL 1 HOUR,
        max(loaded_at) + INTERVAL 3 HOUR,
        INTERVAL 1 HOUR
    )) AS checked_at
    FROM loads
)
SELECT checked_at, loaded_at AS max_loaded_at, date_diff('second', loaded_at, checked_at) AS age_s,
       CASE WHEN age_s > 7200 THEN 'error' WHEN age_s > 1800 THEN 'warn' ELSE 'pass' END AS status
FROM checks ASOF JOIN loads ON checked_at >= loaded_at
