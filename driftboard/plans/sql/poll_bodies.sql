SELECT source, poll_id, polled_at::TIMESTAMP AS polled_at, asked_for,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
            THEN json_extract(body, '$[*]') END END AS items
FROM (
    SELECT 'arrivals' AS source, poll_id, polled_at, line_id AS asked_for, body FROM arrival_polls
    UNION ALL SELECT 'status', poll_id, polled_at, mode_name, body FROM status_polls
    UNION ALL SELECT 'disruptions', poll_id, polled_at, line_id, body FROM disruption_polls
)
