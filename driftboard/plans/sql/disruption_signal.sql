-- uses: reliability_windows
SELECT window_start, window_end, line_id, naptan_id, n_total, n_incomplete
FROM reliability_windows
WHERE n_completed = 0 AND n_incomplete > 0
