-- uses: log_arrivals
SELECT time_bucket(INTERVAL 5 MINUTE, last_event_seen) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, last_event_seen + INTERVAL 5 MINUTE) AS window_end,
       line_id, naptan_id,
       count(*) AS n_total,
       count(*) FILTER (completed) AS n_completed,
       count(*) FILTER (NOT completed) AS n_incomplete,
       avg(delay_s) FILTER (completed) AS avg_delay_s,
       min(delay_s) FILTER (completed) AS min_delay_s,
       max(delay_s) FILTER (completed) AS max_delay_s,
       quantile_cont(delay_s, 0.5) FILTER (completed) AS p50_delay_s,
       quantile_cont(delay_s, 0.99) FILTER (completed) AS p99_delay_s
FROM log_arrivals
WHERE last_event_seen + INTERVAL 12 MINUTE
      <= (SELECT date_trunc('millisecond', max(last_event_seen)) FROM log_arrivals)
GROUP BY 1, 2, 3, 4
