-- uses: reconcile_hours, arrival_records
WITH days AS (
    SELECT unnest(generate_series(
        min(hour_start)::DATE, max(hour_start)::DATE, INTERVAL 1 DAY
    ))::DATE AS "day"
    FROM reconcile_hours
),
totals AS (
    SELECT "day", coalesce(sum(n_topic), 0)::BIGINT AS n_topic,
           coalesce(sum(n_warehouse), 0)::BIGINT AS n_warehouse,
           coalesce(sum(diff), 0)::BIGINT AS diff,
           (count(*) FILTER (diff <> 0))::INT AS n_hours_off
    FROM days LEFT JOIN reconcile_hours ON hour_start::DATE = "day"
    GROUP BY 1
)
SELECT *,
       (SELECT count(*) FROM arrival_records WHERE NOT good AND msg_ts::DATE = "day")
           AS n_quarantined,
       n_topic = 0 AND n_warehouse > 0 AS source_expired,
       CASE WHEN diff = 0 THEN 'OK' ELSE 'MISMATCH' END AS verdict,
       (diff <> 0)::INT AS exit_code
FROM totals
