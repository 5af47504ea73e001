-- uses: staging_arrivals
SELECT hour_start, coalesce(t.n, 0) AS n_topic, coalesce(w.n, 0) AS n_warehouse,
       n_topic - n_warehouse AS diff
FROM (
    SELECT date_trunc('hour', msg_ts::TIMESTAMP) AS hour_start, count(*) AS n
    FROM arrival_topic GROUP BY 1
) t
FULL JOIN (
    SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS n
    FROM staging_arrivals WHERE ingested_at IS NOT NULL GROUP BY 1
) w USING (hour_start)
ORDER BY 1
