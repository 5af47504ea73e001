-- uses: reliability_windows, collection_runs
SELECT window_start, window_end, line_id, naptan_id, n_total, n_completed,
       count(*) FILTER (run_start >= window_start AND run_start < window_end) > 0 AS at_run_start,
       count(*) FILTER (run_end >= window_start AND run_end < window_end) > 0 AS at_run_end,
       count(*) FILTER (window_start <= run_end AND window_end > run_end - INTERVAL 12 MINUTE) > 0
           AS in_run_tail
FROM reliability_windows LEFT JOIN collection_runs USING (line_id)
GROUP BY 1, 2, 3, 4, 5, 6
