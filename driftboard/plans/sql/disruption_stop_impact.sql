-- uses: disruption_records, arrivals_batch
WITH live AS (
    SELECT doc ->> 'line_id' AS line_id, doc ->> 'description' AS description, event_ts,
           json_extract_string(doc, '$.affected_stops[*].naptanId') AS stops
    FROM disruption_records
    WHERE good AND event_type = 'disruption' AND (doc ->> 'category') = 'Live'
),
named AS (
    SELECT DISTINCT line_id, description, announced_at, unnest(stops) AS naptan_id
    FROM (
        SELECT *,
               min(event_ts) OVER (PARTITION BY line_id, description, event_ts::DATE) AS announced_at
        FROM live
        WHERE line_id IS NOT NULL AND description IS NOT NULL
    )
)
SELECT n.line_id, description, announced_at, n.naptan_id,
       count(*) FILTER (last_event_seen < announced_at) AS n_before,
       count(*) FILTER (last_event_seen >= announced_at) AS n_after,
       avg(delay_s) FILTER (completed AND last_event_seen < announced_at) AS avg_delay_before_s,
       avg(delay_s) FILTER (completed AND last_event_seen >= announced_at) AS avg_delay_after_s
FROM named n
LEFT JOIN arrivals_batch a
  ON a.line_id = n.line_id AND a.naptan_id = n.naptan_id
 AND last_event_seen >= announced_at - INTERVAL 30 MINUTE
 AND last_event_seen < announced_at + INTERVAL 30 MINUTE
WHERE n.naptan_id IS NOT NULL
GROUP BY 1, 2, 3, 4
