-- uses: arrival_records, status_records, disruption_records
SELECT topic, msg_partition, msg_offset, msg_ts, value_str,
       CASE WHEN coalesce(value_str, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN event_type IS NULL THEN 'no_event_type'
            WHEN (doc ->> 'event_ts') IS NULL THEN 'no_event_ts'
            ELSE 'bad_event_ts' END AS reason
FROM (
    SELECT 'arrivals' AS topic, * FROM arrival_records
    UNION ALL SELECT 'status', * FROM status_records
    UNION ALL SELECT 'disruptions', * FROM disruption_records
)
WHERE NOT good
