-- uses: silver_arrivals_stream
SELECT line_id, as_of, count(*) AS n_total, count(*) FILTER (completed) AS n_completed,
       count(*) FILTER (completed AND delay_s <= 60) AS n_on_time, n_on_time / n_total AS score,
       avg(delay_s) FILTER (completed) AS avg_delay_s
FROM (
    SELECT *, max(last_event_seen) OVER (PARTITION BY line_id) AS as_of
    FROM silver_arrivals_stream
    WHERE line_id IS NOT NULL
)
WHERE last_event_seen > as_of - INTERVAL 60 MINUTE
GROUP BY 1, 2
