-- uses: declared_statuses
SELECT line_id, status_severity, status_severity_description, valid_from, valid_to, reason,
       event_ts, msg_offset
FROM declared_statuses
QUALIFY row_number()
    OVER (PARTITION BY line_id ORDER BY event_ts DESC, status_severity, msg_offset DESC) = 1
