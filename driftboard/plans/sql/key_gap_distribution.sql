-- uses: trip_predictions
WITH gaps AS (
    SELECT line_id,
           date_diff('microsecond',
                     lag(event_ts) OVER (PARTITION BY line_id, vehicle_id, naptan_id ORDER BY event_ts),
                     event_ts) / 1e6 AS gap
    FROM trip_predictions
)
SELECT line_id, count(*) AS n_gaps, quantile_cont(gap, 0.5) AS p50_s,
       quantile_cont(gap, 0.9) AS p90_s, quantile_cont(gap, 0.99) AS p99_s, max(gap) AS max_s,
       count(*) FILTER (gap > 300) AS n_over_5m, count(*) FILTER (gap > 600) AS n_over_10m,
       count(*) FILTER (gap > 900) AS n_over_15m
FROM gaps
WHERE gap IS NOT NULL
GROUP BY 1
