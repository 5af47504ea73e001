-- uses: log_arrivals, warehouse_arrivals
SELECT coalesce(l.line_id, w.line_id) AS line_id,
       coalesce(l.vehicle_id, w.vehicle_id) AS vehicle_id,
       coalesce(l.naptan_id, w.naptan_id) AS naptan_id,
       coalesce(l.first_event_seen, w.first_event_seen) AS first_event_seen,
       CASE WHEN w.vehicle_id IS NULL THEN 'log_only'
            WHEN l.vehicle_id IS NULL THEN 'warehouse_only'
            WHEN l IS NOT DISTINCT FROM w THEN 'equal'
            ELSE 'different' END AS outcome,
       l.n_predictions AS log_predictions, w.n_predictions AS warehouse_predictions,
       l.delay_s AS log_delay_s, w.delay_s AS warehouse_delay_s
FROM log_arrivals l
FULL JOIN warehouse_arrivals w
  ON l.line_id IS NOT DISTINCT FROM w.line_id AND l.vehicle_id = w.vehicle_id
 AND l.naptan_id IS NOT DISTINCT FROM w.naptan_id AND l.first_event_seen = w.first_event_seen
