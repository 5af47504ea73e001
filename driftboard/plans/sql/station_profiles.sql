-- uses: arrivals_batch
SELECT line_id, naptan_id,
       count(*) FILTER (completed) / count(*) AS completed_share,
       quantile_cont(delay_s, 0.5) FILTER (completed) AS p50_delay_s,
       quantile_cont(delay_s, 0.9) FILTER (completed) AS p90_delay_s
FROM arrivals_batch
WHERE line_id IS NOT NULL AND naptan_id IS NOT NULL
GROUP BY 1, 2
HAVING count(delay_s) FILTER (completed) >= 3
