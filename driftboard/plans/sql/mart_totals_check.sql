-- uses: arrivals_batch, reliability_windows, mart_hourly, mart_daily
WITH actual AS (
    SELECT last_event_seen::DATE AS "day", count(*) AS n_arrivals,
           count(*) FILTER (completed) AS n_arrivals_completed
    FROM arrivals_batch
    GROUP BY 1
), claimed AS (
    SELECT summary, "day", sum(n_total)::BIGINT AS n_total, sum(n_completed)::BIGINT AS n_completed
    FROM (
        SELECT 'windows' AS summary, window_start::DATE AS "day", n_total, n_completed
        FROM reliability_windows
        UNION ALL SELECT 'mart_hourly', hour_start::DATE, n_total, n_completed FROM mart_hourly
        UNION ALL SELECT 'mart_daily', "day", n_total, n_completed FROM mart_daily
    )
    GROUP BY 1, 2
)
SELECT summary, "day", n_arrivals, n_arrivals_completed, n_total, n_completed,
       n_total = n_arrivals AND n_completed = n_arrivals_completed AS conserved
FROM claimed FULL JOIN actual USING ("day")
