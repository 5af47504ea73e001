-- uses: poll_bodies
WITH elements AS (
    SELECT source, poll_id, polled_at, asked_for, len(items) AS n_items,
           (generate_subscripts(items, 1) - 1)::INT AS item_no, unnest(items) AS item,
           CASE source
               WHEN 'arrivals' THEN ['timestamp', 'lineId', 'timeToStation', 'id', 'vehicleId',
                   'naptanId', 'stationName', 'lineName', 'platformName', 'currentLocation',
                   'expectedArrival', 'timeToLive', 'modeName']
               WHEN 'status' THEN ['lineStatuses', 'id']
               ELSE ['category'] END AS required
    FROM poll_bodies
)
SELECT * EXCLUDE (required),
       list_filter(required, lambda k: NOT coalesce(json_exists(item, k), false))[1] AS absent_key
FROM elements
