-- uses: arrivals_batch
SELECT line_id,
       CASE WHEN isodow(last_event_seen) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       hour(last_event_seen)::INT AS hour_of_day,
       count(DISTINCT last_event_seen::DATE) AS n_days,
       count(*) AS n_total,
       count(*) FILTER (completed) AS n_completed,
       n_completed / n_total AS completed_share,
       avg(delay_s) FILTER (completed) AS avg_delay_s,
       quantile_cont(delay_s, 0.5) FILTER (completed) AS p50_delay_s,
       quantile_cont(delay_s, 0.99) FILTER (completed) AS p99_delay_s
FROM arrivals_batch
GROUP BY 1, 2, 3
