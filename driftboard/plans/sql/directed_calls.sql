-- uses: station_calls, kept_rows
WITH directions AS (
    SELECT line_id, vehicle_id, naptan_id, event_ts AS last_event_seen, min(direction) AS direction
    FROM kept_rows WHERE direction IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT * FROM station_calls JOIN directions USING (line_id, vehicle_id, naptan_id, last_event_seen)
