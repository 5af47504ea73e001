-- uses: poll_elements
WITH contents AS (
    SELECT poll_id, item_no, polled_at, item, asked_for AS line_id,
           nullif(item ->> 'lastUpdate', '') AS last_update,
           item ->> 'category' AS category,
           item ->> 'categoryDescription' AS category_description,
           item ->> 'description' AS description,
           item ->> 'closureText' AS closure_text,
           from_json(item -> 'affectedRoutes', '[{"id": "TEXT", "name": "TEXT"}]') AS routes,
           from_json(item -> 'affectedStops', '[{"naptanId": "TEXT", "commonName": "TEXT"}]')
               AS stops
    FROM poll_elements
    WHERE source = 'disruptions' AND absent_key IS NULL
)
SELECT poll_id, item_no, 1 AS schema_version, 'disruption' AS event_type,
       CASE WHEN last_update IS NULL THEN polled_at
            ELSE TRY_CAST(last_update AS TIMESTAMPTZ)::TIMESTAMP END AS event_ts,
       polled_at AS ingested_at, line_id, category, category_description, description, closure_text,
       CASE WHEN json_type(item, 'affectedRoutes') = 'ARRAY' THEN coalesce(
           array_to_string(item ->> '$.affectedRoutes[*].id', ','), ''
       ) END AS route_ids,
       CASE WHEN json_type(item, 'affectedStops') = 'ARRAY' THEN coalesce(
           array_to_string(item ->> '$.affectedStops[*].naptanId', ','), ''
       ) END AS stop_ids,
       count(*) OVER same_content - 1 AS n_skipped
FROM contents
WINDOW same_content AS (
    PARTITION BY line_id, category, category_description, description, closure_text, routes, stops
)
QUALIFY row_number() OVER (same_content ORDER BY polled_at, poll_id, item_no) = 1
