-- uses: arrivals_with_status
SELECT line_id, status_severity, count(*) AS n_total,
       count(*) FILTER (completed) AS n_completed,
       n_completed / n_total AS completed_share,
       avg(delay_s) FILTER (completed) AS avg_delay_s,
       quantile_cont(delay_s, 0.5) FILTER (completed) AS p50_delay_s,
       quantile_cont(delay_s, 0.99) FILTER (completed) AS p99_delay_s
FROM arrivals_with_status
GROUP BY 1, 2
