-- uses: trip_predictions
WITH gaps AS (SELECT unnest([5, 10, 15]) AS gap_minutes),
silences AS (
    SELECT *,
           event_ts - lag(event_ts)
               OVER (PARTITION BY line_id, vehicle_id, naptan_id ORDER BY event_ts) AS silence
    FROM trip_predictions
),
numbered AS (
    SELECT *,
           count(*) FILTER (silence > to_minutes(gap_minutes)) OVER (
               PARTITION BY gap_minutes, line_id, vehicle_id, naptan_id ORDER BY event_ts
           ) AS trip_no
    FROM (SELECT *, unnest((SELECT list(gap_minutes) FROM gaps)) AS gap_minutes FROM silences)
),
trips AS (
    SELECT gap_minutes, trip_no, min(time_to_station) <= 60 AS completed,
           date_diff('second', arg_min_null(expected, event_ts), arg_max_null(expected, event_ts))
               AS delay_s
    FROM numbered
    GROUP BY gap_minutes, line_id, vehicle_id, naptan_id, trip_no
)
SELECT gap_minutes, count(trip_no) AS n_arrivals, count(*) FILTER (completed) AS n_completed,
       n_completed / nullif(n_arrivals, 0) AS completed_share,
       avg(delay_s) FILTER (completed) AS avg_delay_s,
       quantile_cont(delay_s, 0.5) FILTER (completed) AS p50_delay_s,
       quantile_cont(delay_s, 0.99) FILTER (completed) AS p99_delay_s
FROM gaps LEFT JOIN trips USING (gap_minutes)
GROUP BY 1
