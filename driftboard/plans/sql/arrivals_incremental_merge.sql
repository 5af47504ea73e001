-- uses: surviving_copies
WITH predictions AS (
    SELECT *, expected_arrival AS expected FROM surviving_copies WHERE event_ts IS NOT NULL
),
marked AS (
    SELECT *,
           coalesce(event_ts - lag(event_ts)
                        OVER (PARTITION BY line_id, vehicle_id, naptan_id ORDER BY event_ts)
                    > INTERVAL 10 MINUTE, true)::INT AS opens
    FROM predictions
),
numbered AS (
    SELECT *,
           sum(opens) OVER (PARTITION BY line_id, vehicle_id, naptan_id ORDER BY event_ts) AS trip
    FROM marked
)
SELECT line_id, vehicle_id, naptan_id,
       min(event_ts) AS first_event_seen, max(event_ts) AS last_event_seen,
       arg_min_null(expected, event_ts) AS first_expected,
       arg_max_null(expected, event_ts) AS last_expected,
       min(time_to_station) AS lowest_tts, count(*) AS n_predictions,
       lowest_tts <= 60 AS completed,
       date_diff('second', first_expected, last_expected) AS delay_s,
       max(first_loaded_at)::DATE AS complete_on
FROM numbered
GROUP BY line_id, vehicle_id, naptan_id, trip
