-- uses: arrival_records
SELECT count(*) AS n, min(skew) AS min_s, avg(skew) AS avg_s, quantile_cont(skew, 0.5) AS p50_s,
       quantile_cont(skew, 0.99) AS p99_s, max(skew) AS max_s
FROM (
    SELECT date_diff('microsecond', event_ts, ingested_at) / 1e6 AS skew
    FROM arrival_records
    WHERE event_type = 'arrival'
)
