-- uses: arrivals_batch
SELECT line_id, time_bucket(INTERVAL 5 MINUTE, last_event_seen) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, last_event_seen + INTERVAL 5 MINUTE) AS window_end,
       count(*) AS n_total,
       count(*) FILTER (completed) AS n_completed,
       count(*) FILTER (NOT completed) AS n_incomplete,
       avg(delay_s) FILTER (completed) AS avg_delay_s,
       coalesce(n_total >= 3 AND (n_completed = 0 OR avg_delay_s >= 120), false) AS degraded
FROM arrivals_batch
WHERE line_id IS NOT NULL
GROUP BY 1, 2, 3
