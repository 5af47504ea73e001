-- uses: trip_predictions
WITH trips AS (
    SELECT line_id, arg_min_null(expected, event_ts) AS first_expected,
           date_diff('second', first_expected, arg_max_null(expected, event_ts)) AS drift,
           date_diff('second', min(expected), max(expected)) AS spread,
           date_diff('second', first_expected, arg_max_null(ingested_at, event_ts))
               + arg_max_null(time_to_station, event_ts) AS by_clock
    FROM trip_predictions
    GROUP BY line_id, vehicle_id, naptan_id, trip
    HAVING min(time_to_station) <= 60
)
SELECT line_id, count(*) AS n_measured, count(*) FILTER (drift < 0) AS n_early,
       count(*) FILTER (spread > abs(drift)) AS n_wavering, avg(drift) AS avg_drift_s,
       avg(spread) AS avg_spread_s, avg(by_clock) AS avg_clock_s
FROM trips
WHERE drift IS NOT NULL
GROUP BY 1
