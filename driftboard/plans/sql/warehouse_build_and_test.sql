-- uses: staging_arrivals, predictions_table, expected_arrival_violations, unknown_lines
WITH results (model, test, column_name, failures) AS (
    SELECT 'staging', 'not_null',
           unnest(['row_fingerprint', 'line_id', 'vehicle_id', 'naptan_id', 'event_ts',
                   'ingested_at', 'expected_arrival', 'time_to_station']),
           count(*) - unnest([count(row_fingerprint), count(line_id), count(vehicle_id),
                              count(naptan_id), count(event_ts), count(ingested_at),
                              count(expected_arrival), count(time_to_station)])
    FROM staging_arrivals
    UNION ALL
    SELECT 'staging', 'unique', 'row_fingerprint', count(*)
    FROM (SELECT 1 FROM staging_arrivals GROUP BY row_fingerprint HAVING count(*) > 1)
    UNION ALL
    SELECT 'staging', 'relationships', 'line_id', coalesce(sum(n_rows), 0)::BIGINT
    FROM unknown_lines
    UNION ALL
    SELECT 'staging', 'accepted_values', 'event_type', count(DISTINCT event_type)
    FROM staging_arrivals WHERE event_type <> 'arrival'
    UNION ALL
    SELECT 'staging', 'matches_countdown', 'expected_arrival', count(*)
    FROM expected_arrival_violations
    UNION ALL
    SELECT 'predictions', 'not_null', 'prediction_key', count(*) - count(prediction_key)
    FROM predictions_table
    UNION ALL
    SELECT 'predictions', 'unique', 'prediction_key', count(*)
    FROM (SELECT 1 FROM predictions_table GROUP BY prediction_key HAVING count(prediction_key) > 1)
)
SELECT *,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN test = 'unique' AND model = 'staging' AND failures <= 100 THEN 'warn'
            ELSE 'error' END AS status
FROM results
