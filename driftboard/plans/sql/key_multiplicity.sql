WITH counts AS (
    SELECT ['with_location', 'with_platform', NULL, 'prediction']
               [grouping(platform_name, current_location) + 1] AS candidate,
           count(*) AS n
    FROM board_rows
    WHERE vehicle_id <> '000'
    GROUP BY line_id, vehicle_id, naptan_id, event_ts, ROLLUP (platform_name, current_location)
)
SELECT candidate, count(n) AS n_keys, count(*) FILTER (n > 1) AS n_repeated, min(n) AS min_rows,
       avg(n) AS avg_rows, quantile_cont(n, 0.5) AS p50_rows, quantile_cont(n, 0.99) AS p99_rows,
       max(n) AS max_rows
FROM (SELECT unnest(['prediction', 'with_platform', 'with_location']) AS candidate)
LEFT JOIN counts USING (candidate)
GROUP BY 1
