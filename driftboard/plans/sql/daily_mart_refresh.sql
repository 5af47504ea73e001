-- uses: warehouse_arrivals
SELECT last_event_seen::DATE AS "day", line_id,
       count(*) AS n_total,
       count(*) FILTER (completed) AS n_completed,
       count(*) FILTER (NOT completed) AS n_incomplete,
       avg(delay_s) FILTER (completed) AS avg_delay_s,
       min(delay_s) FILTER (completed) AS min_delay_s,
       max(delay_s) FILTER (completed) AS max_delay_s,
       quantile_cont(delay_s, 0.5) FILTER (completed) AS p50_delay_s,
       quantile_cont(delay_s, 0.99) FILTER (completed) AS p99_delay_s
FROM warehouse_arrivals
GROUP BY 1, 2
