-- uses: landed_rows, busiest_ids
SELECT id, ingested_at, event_ts, line_id, vehicle_id, station_name, platform_name, direction,
       current_location, destination_name, time_to_station
FROM landed_rows
WHERE id = (SELECT id FROM busiest_ids WHERE place = 1)
ORDER BY ingested_at NULLS FIRST
