-- uses: trip_predictions
WITH errors AS (
    SELECT line_id, time_to_station,
           date_diff('second', expected, arg_max_null(expected, event_ts) OVER arrival) AS error
    FROM trip_predictions
    WINDOW arrival AS (PARTITION BY line_id, vehicle_id, naptan_id, trip)
    QUALIFY min(time_to_station) OVER arrival <= 60 AND event_ts < max(event_ts) OVER arrival
)
SELECT line_id, time_to_station // 60 AS horizon_min, count(*) AS n_predictions,
       avg(error) AS avg_error_s, avg(abs(error)) AS mae_s,
       quantile_cont(abs(error), 0.9) AS p90_abs_error_s,
       count(*) FILTER (abs(error) <= 60) / count(*) AS share_within_60
FROM errors
WHERE error IS NOT NULL AND time_to_station >= 0
GROUP BY 1, 2
