-- uses: polled_statuses
SELECT 1 AS schema_version, 'line_status' AS event_type,
       min(polled_at) AS event_ts, min(polled_at) AS ingested_at,
       line_id, status_severity, status_severity_description, valid_from, valid_to, reason,
       count(*) - 1 AS n_skipped
FROM polled_statuses
GROUP BY line_id, status_severity, status_severity_description, valid_from, valid_to, reason
