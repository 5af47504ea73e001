-- uses: line_health_windows
SELECT line_id, min(window_start) AS episode_start, min(window_end) AS detected_at,
       max(window_end) AS episode_end, count(*) AS n_windows, sum(n_total)::BIGINT AS n_total,
       sum(n_incomplete)::BIGINT AS n_incomplete, max(avg_delay_s) AS peak_delay_s
FROM (
    SELECT *,
           epoch(window_start) - 300 * row_number() OVER (PARTITION BY line_id ORDER BY window_start)
               AS chain
    FROM line_health_windows
    WHERE degraded
)
GROUP BY line_id, chain
