-- uses: trip_predictions
SELECT line_id, vehicle_id, naptan_id,
       min(event_ts) AS first_event_seen, max(event_ts) AS last_event_seen,
       arg_min_null(expected, event_ts) AS first_expected,
       arg_max_null(expected, event_ts) AS last_expected,
       min(time_to_station) AS lowest_tts, count(*) AS n_predictions,
       lowest_tts <= 60 AS completed,
       date_diff('second', first_expected, last_expected) AS delay_s
FROM trip_predictions
GROUP BY line_id, vehicle_id, naptan_id, trip
