SELECT md5(raw_json) AS row_fingerprint, TRY_CAST(raw_json AS JSON) ->> 'line_id' AS line_id,
       count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
       min(loaded_at)::TIMESTAMP AS first_loaded_at, max(loaded_at)::TIMESTAMP AS last_loaded_at,
       CASE WHEN n_loads = 1 THEN 'source_repeat'
            WHEN n_loads = n_rows THEN 'reloaded'
            ELSE 'both' END AS cause
FROM warehouse_raw
GROUP BY raw_json
HAVING count(*) > 1
