-- uses: polled_statuses
WITH states AS (
    SELECT line_id, poll_id, polled_at, min(status_severity) AS worst_severity,
           list_sort(list(DISTINCT json_array(
               status_severity, status_severity_description, valid_from, valid_to, reason
           )::VARCHAR)) AS state
    FROM polled_statuses
    WHERE line_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT line_id, poll_id, polled_at, len(state)::INT AS n_statuses, worst_severity,
       row_number() OVER (PARTITION BY line_id, state ORDER BY polled_at, poll_id) > 1
           AS seen_before
FROM states
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY line_id ORDER BY polled_at, poll_id)
