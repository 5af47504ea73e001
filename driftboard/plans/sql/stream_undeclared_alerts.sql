-- uses: silver_arrivals_stream, declared_statuses
SELECT line_id, vehicle_id, naptan_id, first_event_seen, last_event_seen, delay_s
FROM silver_arrivals_stream a
WHERE line_id IS NOT NULL AND completed AND delay_s > 300
  AND NOT EXISTS (
      SELECT 1 FROM declared_statuses s
      WHERE s.line_id = a.line_id AND status_severity < 10
        AND event_ts BETWEEN last_event_seen - INTERVAL 30 MINUTE AND last_event_seen
  )
