-- uses: good_statuses
SELECT *
FROM good_statuses
WHERE event_type = 'line_status' AND line_id IS NOT NULL AND status_severity IS NOT NULL
