-- uses: arrivals_batch
WITH scores AS (
    SELECT line_id, line_name, count(vehicle_id) AS n_total,
           count(*) FILTER (completed) AS n_completed,
           count(*) FILTER (completed AND delay_s <= 60) AS n_on_time,
           n_on_time / nullif(n_total, 0) AS score,
           quantile_cont(delay_s, 0.5) FILTER (completed) AS p50_delay_s
    FROM transit_lines LEFT JOIN arrivals_batch USING (line_id)
    GROUP BY 1, 2
)
SELECT *,
       CASE WHEN score IS NOT NULL THEN rank() OVER (ORDER BY score DESC NULLS LAST) END::INT
           AS line_rank
FROM scores
