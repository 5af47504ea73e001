-- uses: kept_rows
SELECT line_id, count(*) AS n_rows,
       count(DISTINCT (vehicle_id, naptan_id, event_ts)) AS n_predictions,
       count(DISTINCT (vehicle_id, naptan_id, event_ts, platform_name)) - n_predictions
           AS n_platform_extra,
       count(DISTINCT (vehicle_id, naptan_id, event_ts, platform_name, ingested_at))
           - n_predictions - n_platform_extra AS n_refetch_extra,
       n_rows - n_predictions - n_platform_extra - n_refetch_extra AS n_repeat_extra
FROM kept_rows
GROUP BY 1
