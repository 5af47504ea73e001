-- uses: staging_arrivals
SELECT row_fingerprint, line_id, vehicle_id, naptan_id, event_ts, time_to_station,
       expected_arrival, loaded_at,
       date_diff('second', event_ts, expected_arrival) - time_to_station AS off_s
FROM staging_arrivals
WHERE abs(off_s) > 1
