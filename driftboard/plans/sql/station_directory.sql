-- uses: landed_rows
WITH commonest AS (
    SELECT naptan_id, station_name, count(*) AS n
    FROM landed_rows
    WHERE station_name IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY naptan_id ORDER BY count(*) DESC, station_name) = 1
),
totals AS (
    SELECT naptan_id, count(*) AS n_rows, count(DISTINCT station_name) AS n_spellings,
           count(DISTINCT line_id) AS n_lines, count(DISTINCT platform_name) AS n_platforms,
           min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
    FROM landed_rows
    WHERE naptan_id IS NOT NULL
    GROUP BY 1
)
SELECT naptan_id, station_name, coalesce(n, 0) AS n_name_rows, totals.* EXCLUDE (naptan_id)
FROM totals LEFT JOIN commonest USING (naptan_id)
