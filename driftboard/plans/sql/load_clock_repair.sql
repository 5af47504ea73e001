-- uses: staging_arrivals
SELECT loaded_at AS stored_loaded_at,
       CASE WHEN shifted THEN timezone('America/Los_Angeles', loaded_at)::TIMESTAMP
            ELSE loaded_at END AS repaired_loaded_at,
       shifted, n_rows
FROM (
    SELECT loaded_at, count(*) AS n_rows,
           coalesce(loaded_at + INTERVAL 1 HOUR < max(ingested_at), false) AS shifted
    FROM staging_arrivals
    GROUP BY 1
)
