-- uses: status_history, line_health_windows
SELECT s.line_id, period_start AS declared_at, status_severity, count(window_end) AS n_windows,
       count(*) FILTER (degraded) AS n_degraded, min(window_end) FILTER (degraded) AS signal_at,
       date_diff('second', signal_at, period_start) AS lead_s
FROM status_history s
LEFT JOIN line_health_windows h
  ON s.line_id = h.line_id AND window_end BETWEEN period_start - INTERVAL 30 MINUTE AND period_start
WHERE is_onset
GROUP BY 1, 2, 3
