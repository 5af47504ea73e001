-- uses: poll_bodies, poll_rejects
WITH rejected AS (
    SELECT source, poll_id, count(missing_key) AS n FROM poll_rejects GROUP BY source, poll_id
)
SELECT source, asked_for, polled_at::DATE AS "day", count(*) AS n_polls,
       count(*) FILTER (items IS NULL) AS n_unreadable,
       count(*) FILTER (len(items) = 0) AS n_empty,
       coalesce(sum(len(items)), 0)::BIGINT AS n_elements,
       coalesce(sum(n), 0)::BIGINT AS n_rejected,
       CASE source
           WHEN 'status' THEN asked_for IN (SELECT mode_name FROM transit_lines)
           ELSE asked_for IN (SELECT line_id FROM transit_lines) END AS is_listed
FROM poll_bodies LEFT JOIN rejected USING (source, poll_id)
GROUP BY 1, 2, 3
