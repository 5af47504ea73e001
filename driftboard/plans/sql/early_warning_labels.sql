-- uses: line_health_windows, status_history
SELECT line_id, window_start, window_end,
       EXISTS (
           SELECT 1 FROM status_history s
           WHERE s.line_id = h.line_id AND is_onset AND period_start > window_end
             AND period_start <= window_end + INTERVAL 15 MINUTE
       ) AS label
FROM line_health_windows h
WHERE NOT EXISTS (
    SELECT 1 FROM status_history s
    WHERE s.line_id = h.line_id AND status_severity < 10 AND window_end >= period_start
      AND window_end < coalesce(period_end, 'infinity')
)
