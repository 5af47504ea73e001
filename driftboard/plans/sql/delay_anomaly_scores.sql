-- uses: measured_arrivals
WITH centred AS (
    SELECT line_id, vehicle_id, naptan_id, first_event_seen, delay_s,
           count(*) OVER peers AS n_peers, quantile_cont(delay_s, 0.5) OVER peers AS baseline_s
    FROM measured_arrivals
    WINDOW peers AS (PARTITION BY line_id, naptan_id)
),
spread AS (
    SELECT *,
           quantile_cont(abs(delay_s - baseline_s), 0.5) OVER (PARTITION BY line_id, naptan_id)
               AS mad_s
    FROM centred
)
SELECT *,
       CASE WHEN n_peers >= 5 AND mad_s > 0 THEN (delay_s - baseline_s) / (1.4826 * mad_s) END
           AS score,
       coalesce(score > 3.5, false) AS is_anomaly
FROM spread
