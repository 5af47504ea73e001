-- uses: station_calls
WITH legs AS (
    SELECT line_id, lag(naptan_id) OVER journey AS from_naptan_id, naptan_id AS to_naptan_id,
           called_at - lag(called_at) OVER journey AS took
    FROM station_calls
    WINDOW journey AS (PARTITION BY line_id, vehicle_id ORDER BY called_at, naptan_id)
)
SELECT line_id, from_naptan_id, to_naptan_id, count(*) AS n_legs, min(took) AS min_s,
       quantile_cont(took, 0.5) AS p50_s, quantile_cont(took, 0.9) AS p90_s
FROM legs
WHERE from_naptan_id <> to_naptan_id AND took BETWEEN 1 AND 900
GROUP BY 1, 2, 3
