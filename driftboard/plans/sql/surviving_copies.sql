-- uses: staging_arrivals
SELECT md5(line_id || '|' || vehicle_id || '|' || naptan_id || '|'
           || strftime(event_ts, '%Y-%m-%d %H:%M:%S.%f000')) AS prediction_key,
       line_id, vehicle_id, naptan_id, event_ts, ingested_at, time_to_station, expected_arrival,
       loaded_at, event_type, platform_name, row_fingerprint,
       count(*) OVER copies AS n_copies,
       min(loaded_at) OVER copies AS first_loaded_at,
       max(loaded_at) OVER copies AS last_loaded_at
FROM staging_arrivals
WHERE vehicle_id <> '000'
WINDOW copies AS (PARTITION BY line_id, vehicle_id, naptan_id, event_ts)
QUALIFY row_number() OVER (
    copies ORDER BY ingested_at NULLS LAST, time_to_station NULLS LAST,
                    expected_arrival NULLS LAST, loaded_at, row_fingerprint
) = 1
