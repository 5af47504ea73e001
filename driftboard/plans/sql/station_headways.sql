-- uses: directed_calls
WITH gaps AS (
    SELECT line_id, naptan_id, direction,
           called_at - lag(called_at)
               OVER (PARTITION BY line_id, naptan_id, direction ORDER BY called_at) AS headway
    FROM directed_calls
)
SELECT line_id, naptan_id, direction, count(*) AS n_headways, avg(headway) AS avg_headway_s,
       max(headway) AS max_headway_s, count(*) FILTER (headway <= 60) AS n_bunched,
       sum(headway * headway) / nullif(2 * sum(headway), 0) AS expected_wait_s
FROM gaps
WHERE headway <= 1800
GROUP BY 1, 2, 3
