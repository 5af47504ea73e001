-- uses: landed_rows
SELECT line_id, count(*) AS n, min(skew) AS min_s, avg(skew) AS avg_s,
       quantile_cont(skew, 0.5) AS p50_s, quantile_cont(skew, 0.99) AS p99_s, max(skew) AS max_s,
       count(*) FILTER (skew > 120) AS n_over_2m
FROM (
    SELECT line_id, date_diff('microsecond', event_ts, ingested_at) / 1e6 AS skew
    FROM landed_rows
    WHERE event_type = 'arrival'
)
GROUP BY 1
