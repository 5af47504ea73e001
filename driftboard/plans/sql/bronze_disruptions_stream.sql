-- uses: disruption_records
SELECT schema_version, event_type, event_ts, ingested_at,
       doc ->> 'line_id' AS line_id,
       doc ->> 'category' AS category,
       doc ->> 'category_description' AS category_description,
       doc ->> 'description' AS description,
       doc ->> 'closure_text' AS closure_text,
       CASE WHEN json_type(doc, 'affected_routes') = 'ARRAY' THEN coalesce(
           array_to_string(doc ->> '$.affected_routes[*].id', ','), ''
       ) END AS route_ids,
       CASE WHEN json_type(doc, 'affected_stops') = 'ARRAY' THEN coalesce(
           array_to_string(doc ->> '$.affected_stops[*].naptanId', ','), ''
       ) END AS stop_ids,
       ingested_at::DATE AS "date", hour(ingested_at)::INT AS "hour"
FROM disruption_records
WHERE good
