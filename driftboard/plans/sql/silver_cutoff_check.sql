-- uses: silver_graceful_drain
SELECT count(*) AS n_arrivals,
       count(*) FILTER (NOT released_by_drain) AS n_final,
       count(*) FILTER (NOT released_by_drain AND completed) AS n_final_completed,
       count(*) FILTER (released_by_drain) AS n_held,
       count(*) FILTER (released_by_drain AND completed) AS n_held_completed,
       max(last_event_seen) AS max_event_ts,
       max(last_event_seen) FILTER (NOT released_by_drain) AS max_final_seen,
       date_diff('second', max_final_seen, max_event_ts) AS horizon_s
FROM silver_graceful_drain
