-- uses: arrivals_batch, status_history
SELECT a.line_id, vehicle_id, naptan_id, first_event_seen, last_event_seen, completed, delay_s,
       status_severity, period_start AS status_since, status_severity < 10 AS disrupted
FROM arrivals_batch a
LEFT JOIN status_history s
  ON a.line_id = s.line_id AND last_event_seen >= period_start
 AND last_event_seen < coalesce(period_end, 'infinity')
