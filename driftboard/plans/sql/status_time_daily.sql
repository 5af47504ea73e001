-- uses: status_history, declared_statuses
WITH periods AS (
    SELECT line_id, status_severity, date_trunc('second', period_start) AS began,
           date_trunc('second', coalesce(period_end, newest)) AS ended
    FROM status_history
    JOIN (SELECT line_id, max(event_ts) AS newest FROM declared_statuses GROUP BY 1) USING (line_id)
),
pieces AS (
    SELECT line_id, status_severity, midnight::DATE AS "day",
           date_diff('second', greatest(began, midnight), least(ended, midnight + INTERVAL 1 DAY))
               AS lasted
    FROM (
        SELECT *, unnest(generate_series(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight
        FROM periods
    )
)
SELECT line_id, "day", status_severity, sum(lasted)::BIGINT AS duration_s, count(*) AS n_periods,
       sum(lasted) / sum(sum(lasted)) OVER (PARTITION BY line_id, "day") AS share
FROM pieces
WHERE lasted > 0
GROUP BY 1, 2, 3
