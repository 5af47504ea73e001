-- uses: landed_rows
WITH marked AS (
    SELECT line_id, ingested_at, vehicle_id,
           coalesce(ingested_at - lag(ingested_at) OVER (PARTITION BY line_id ORDER BY ingested_at)
                    > INTERVAL 10 MINUTE, true)::INT AS opens
    FROM landed_rows
    WHERE line_id IS NOT NULL AND ingested_at IS NOT NULL
),
numbered AS (
    SELECT *, (sum(opens) OVER (PARTITION BY line_id ORDER BY ingested_at))::INT AS run_no
    FROM marked
)
SELECT line_id, run_no, min(ingested_at) AS run_start, max(ingested_at) AS run_end,
       date_diff('second', run_start, run_end) AS duration_s, count(*) AS n_rows,
       count(DISTINCT nullif(vehicle_id, '000')) AS n_vehicles
FROM numbered
GROUP BY 1, 2
