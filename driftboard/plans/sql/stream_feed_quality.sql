-- uses: arrival_records
SELECT time_bucket(INTERVAL 5 MINUTE, msg_ts) AS window_start, count(*) AS n_records,
       count(*) FILTER (NOT good) AS n_quarantined,
       count(*) FILTER (good AND vehicle_id = '000') AS n_unattributable,
       count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (kept AND ingested_at > event_ts + INTERVAL 120 SECOND) AS n_stale
FROM (
    SELECT *, doc ->> 'vehicle_id' AS vehicle_id,
           good AND event_type = 'arrival' AND vehicle_id <> '000' AS kept
    FROM arrival_records
)
GROUP BY 1
