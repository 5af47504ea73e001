-- uses: kept_rows
WITH delays AS (SELECT unnest([30, 60, 120, 300, 600]) AS watermark_s),
fronted AS (
    SELECT line_id, vehicle_id, naptan_id, event_ts,
           max(event_ts) OVER (
               ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS front
    FROM kept_rows
    WHERE ingested_at IS NOT NULL
),
predictions AS (
    SELECT watermark_s, count(*) AS n,
           count(*) FILTER (event_ts + to_seconds(watermark_s) < front) AS n_late
    FROM (SELECT *, unnest((SELECT list(watermark_s) FROM delays)) AS watermark_s FROM fronted)
    GROUP BY watermark_s, line_id, vehicle_id, naptan_id, event_ts
)
SELECT watermark_s, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n_late), 0)::BIGINT AS n_late_rows, count(n) AS n_predictions,
       count(*) FILTER (n = n_late) AS n_lost_predictions
FROM delays LEFT JOIN predictions USING (watermark_s)
GROUP BY 1
