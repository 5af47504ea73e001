-- uses: bronze_arrivals_stream, staging_arrivals
WITH sent AS (
    SELECT line_id, vehicle_id, naptan_id, event_ts, ingested_at, platform_name, time_to_station
    FROM bronze_arrivals_stream
), loaded AS (
    SELECT line_id, vehicle_id, naptan_id, event_ts, ingested_at, platform_name, time_to_station
    FROM staging_arrivals
), marked AS (
    SELECT ingested_at, 'sent' AS mark FROM sent
    UNION ALL SELECT ingested_at, 'loaded' FROM loaded
    UNION ALL SELECT ingested_at, 'missing' FROM (FROM sent EXCEPT ALL FROM loaded)
    UNION ALL SELECT ingested_at, 'surplus' FROM (FROM loaded EXCEPT ALL FROM sent)
)
SELECT time_bucket(INTERVAL 5 MINUTE, ingested_at) AS window_start,
       count(*) FILTER (mark = 'sent') AS n_topic,
       count(*) FILTER (mark = 'loaded') AS n_warehouse,
       count(*) FILTER (mark = 'missing') AS n_missing,
       count(*) FILTER (mark = 'surplus') AS n_surplus
FROM marked
WHERE ingested_at IS NOT NULL
GROUP BY 1
