-- uses: degraded_episodes, disruption_lead_time, status_history
WITH judged AS (
    SELECT line_id,
           CASE WHEN EXISTS (
                    SELECT 1 FROM status_history s
                    WHERE s.line_id = e.line_id AND status_severity < 10
                      AND detected_at >= period_start
                      AND detected_at < coalesce(period_end, 'infinity')
                ) THEN 'known'
                WHEN EXISTS (
                    SELECT 1 FROM status_history s
                    WHERE s.line_id = e.line_id AND is_onset AND period_start > detected_at
                      AND period_start <= detected_at + INTERVAL 30 MINUTE
                ) THEN 'confirmed'
                ELSE 'false' END AS class
    FROM degraded_episodes e
    UNION ALL BY NAME
    SELECT line_id, n_windows, lead_s FROM disruption_lead_time
)
SELECT line_id, count(class) AS n_episodes,
       count(*) FILTER (class = 'known') AS n_known,
       count(*) FILTER (class = 'confirmed') AS n_confirmed,
       count(*) FILTER (class = 'false') AS n_false,
       count(*) FILTER (n_windows > 0) AS n_declared,
       count(lead_s) AS n_foreseen,
       n_confirmed / nullif(n_confirmed + n_false, 0) AS signal_precision,
       n_foreseen / nullif(n_declared, 0) AS signal_recall,
       avg(lead_s) AS avg_lead_s
FROM judged
GROUP BY 1
