-- uses: staging_arrivals
SELECT date_trunc('hour', ingested_at) AS ingest_hour, count(*) AS n_rows,
       round(quantile_cont(latency, 0.5)::DECIMAL(18, 3))::BIGINT AS p50_s,
       round(quantile_cont(latency, 0.95)::DECIMAL(18, 3))::BIGINT AS p95_s,
       min(latency) AS min_s, max(latency) AS max_s
FROM (SELECT *, date_diff('second', ingested_at, loaded_at) AS latency FROM staging_arrivals)
GROUP BY 1
ORDER BY 1 NULLS LAST
