-- uses: good_statuses, disruption_records
WITH contents AS (
    SELECT 'status' AS topic, msg_offset, line_id,
           json_array(schema_version, event_type, status_severity, status_severity_description,
                      valid_from, valid_to, reason)::VARCHAR AS content
    FROM good_statuses
    UNION ALL
    SELECT 'disruptions', msg_offset, doc ->> 'line_id',
           json_array(
               schema_version, event_type, doc ->> 'category', doc ->> 'category_description',
               doc ->> 'description', doc ->> 'closure_text',
               from_json(doc -> 'affected_routes', '[{"id": "TEXT", "name": "TEXT"}]'),
               from_json(doc -> 'affected_stops', '[{"naptanId": "TEXT", "commonName": "TEXT"}]')
           )::VARCHAR
    FROM disruption_records
    WHERE good
)
SELECT topic, msg_offset, line_id,
       min(msg_offset) OVER (PARTITION BY topic, line_id, content) AS first_offset,
       msg_offset = first_offset AS is_new
FROM contents
