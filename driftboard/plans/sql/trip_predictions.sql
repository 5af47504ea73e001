-- uses: kept_rows
WITH predictions AS (
    SELECT line_id, vehicle_id, naptan_id, event_ts, ingested_at, time_to_station, expected
    FROM kept_rows
    QUALIFY row_number() OVER (
        PARTITION BY line_id, vehicle_id, naptan_id, event_ts
        ORDER BY ingested_at NULLS LAST, time_to_station NULLS LAST, expected NULLS LAST
    ) = 1
),
marked AS (
    SELECT *,
           coalesce(event_ts - lag(event_ts)
                        OVER (PARTITION BY line_id, vehicle_id, naptan_id ORDER BY event_ts)
                    > INTERVAL 10 MINUTE, true)::INT AS opens
    FROM predictions
)
SELECT *, sum(opens) OVER (PARTITION BY line_id, vehicle_id, naptan_id ORDER BY event_ts) AS trip
FROM marked
