SELECT count(*) AS n_ids, min(n) AS min_rows, avg(n) AS avg_rows,
       quantile_cont(n, 0.5) AS p50_rows, quantile_cont(n, 0.99) AS p99_rows, max(n) AS max_rows
FROM (SELECT count(*) AS n FROM board_rows GROUP BY id)
