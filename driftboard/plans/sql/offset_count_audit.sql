WITH records AS (SELECT msg_partition, msg_offset, msg_ts::TIMESTAMP AS sent FROM arrival_topic),
hours AS (SELECT date_trunc('hour', sent) AS hour_start, count(*) AS n_records FROM records GROUP BY 1),
marks AS (
    SELECT hour_start, n_records, min(msg_offset) AS at_start,
           coalesce(min(msg_offset) FILTER (sent >= hour_start + INTERVAL 1 HOUR),
                    (SELECT max(msg_offset) + 1 FROM records e
                     WHERE e.msg_partition = r.msg_partition)) AS at_end
    FROM hours JOIN records r ON sent >= hour_start
    GROUP BY hour_start, n_records, msg_partition
)
SELECT hour_start, n_records, sum(at_end - at_start)::BIGINT AS n_by_offsets,
       n_by_offsets - n_records AS overcount
FROM marks
GROUP BY hour_start, n_records
