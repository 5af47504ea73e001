-- uses: declared_statuses
WITH observations AS (
    SELECT line_id, event_ts, min(status_severity) AS status_severity
    FROM declared_statuses GROUP BY 1, 2
),
compared AS (
    SELECT *, lag(status_severity) OVER (PARTITION BY line_id ORDER BY event_ts) AS before
    FROM observations
),
numbered AS (
    SELECT *,
           count(*) FILTER (status_severity IS DISTINCT FROM before)
               OVER (PARTITION BY line_id ORDER BY event_ts) AS period_no
    FROM compared
),
periods AS (
    SELECT line_id, status_severity, min(event_ts) AS period_start, count(*) AS n_observations
    FROM numbered GROUP BY line_id, status_severity, period_no
)
SELECT line_id, period_start, lead(period_start) OVER in_order AS period_end, status_severity,
       lag(status_severity) OVER in_order AS previous_severity, n_observations,
       status_severity < 10 AND coalesce(previous_severity, 10) >= 10 AS is_onset
FROM periods
WINDOW in_order AS (PARTITION BY line_id ORDER BY period_start)
