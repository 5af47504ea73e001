-- uses: arrival_records, bronze_arrivals_stream, log_arrivals
WITH classed AS (
    SELECT CASE WHEN vehicle_id = '000' THEN 'unattributable'
                WHEN event_type = 'arrival' AND vehicle_id IS NOT NULL THEN 'kept'
                ELSE 'other' END AS class
    FROM bronze_arrivals_stream
)
SELECT 'topic' AS stage, count(*) AS n FROM arrival_records
UNION ALL SELECT 'bronze', count(*) FROM classed
UNION ALL SELECT 'quarantine', count(*) FROM arrival_records WHERE NOT good
UNION ALL SELECT 'unattributable', count(*) FROM classed WHERE class = 'unattributable'
UNION ALL SELECT 'kept', count(*) FROM classed WHERE class = 'kept'
UNION ALL SELECT 'other', count(*) FROM classed WHERE class = 'other'
UNION ALL SELECT 'predictions', coalesce(sum(n_predictions), 0)::BIGINT FROM log_arrivals
UNION ALL SELECT 'arrivals', count(*) FROM log_arrivals
UNION ALL SELECT 'completed', count(*) FROM log_arrivals WHERE completed
UNION ALL SELECT 'windows', count(*) FROM (
    SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, last_event_seen), line_id, naptan_id
    FROM log_arrivals
)
UNION ALL SELECT 'warehouse', count(*) FROM warehouse_raw
