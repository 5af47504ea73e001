-- uses: staging_arrivals
SELECT line_id, count(*) AS n_rows, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM staging_arrivals ANTI JOIN transit_lines USING (line_id)
WHERE line_id IS NOT NULL
GROUP BY 1
