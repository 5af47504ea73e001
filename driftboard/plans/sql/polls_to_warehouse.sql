-- uses: published_arrival_fields
WITH messages AS (
    SELECT line_id, vehicle_id, naptan_id, ingested_at, time_to_station,
           TRY_CAST(event_ts AS TIMESTAMPTZ)::TIMESTAMP AS made_at,
           TRY_CAST(expected_arrival AS TIMESTAMPTZ)::TIMESTAMP AS expected
    FROM published_arrival_fields
),
predictions AS (
    SELECT * FROM messages
    WHERE made_at IS NOT NULL AND vehicle_id <> '000'
    QUALIFY row_number() OVER (
        PARTITION BY line_id, vehicle_id, naptan_id, made_at
        ORDER BY ingested_at NULLS LAST, time_to_station NULLS LAST, expected NULLS LAST
    ) = 1
),
marked AS (
    SELECT *,
           coalesce(made_at - lag(made_at)
                        OVER (PARTITION BY line_id, vehicle_id, naptan_id ORDER BY made_at)
                    > INTERVAL 10 MINUTE, true)::INT AS opens
    FROM predictions
),
numbered AS (
    SELECT *,
           sum(opens) OVER (PARTITION BY line_id, vehicle_id, naptan_id ORDER BY made_at) AS trip
    FROM marked
),
arrivals AS (
    SELECT line_id, count(*) AS n_predictions, min(time_to_station) <= 60 AS completed,
           date_diff('second', arg_min_null(expected, made_at), arg_max_null(expected, made_at))
               AS delay_s
    FROM numbered
    GROUP BY line_id, vehicle_id, naptan_id, trip
)
SELECT line_id, count(ingested_at) AS n_published,
       count(ingested_at) - count(made_at) AS n_quarantined, count(made_at) AS n_loaded,
       coalesce(sum(n_predictions), 0)::BIGINT AS n_predictions, count(n_predictions) AS n_arrivals,
       count(*) FILTER (completed) AS n_completed, avg(delay_s) FILTER (completed) AS avg_delay_s
FROM (FROM messages UNION ALL BY NAME FROM arrivals)
GROUP BY line_id
