-- uses: arrival_records
WITH declared AS (
    SELECT unnest(['schema_version', 'event_type', 'event_ts', 'ingested_at', 'line_id',
                   'time_to_station', 'id', 'vehicle_id', 'naptan_id', 'station_name', 'line_name',
                   'platform_name', 'current_location', 'expected_arrival', 'time_to_live',
                   'mode_name']) AS field, 'required' AS role
    UNION ALL
    SELECT unnest(['towards', 'direction', 'destination_name', 'destination_naptan_id']), 'optional'
),
messages AS (SELECT schema_version, doc FROM arrival_records WHERE good),
fields AS (
    SELECT schema_version, unnest(json_keys(doc)) AS field FROM messages
    UNION
    SELECT schema_version, unnest((SELECT list(field) FROM declared)) FROM messages
),
found AS (
    SELECT f.schema_version, f.field, coalesce(d.role, 'undeclared') AS role,
           json_type(m.doc, '/' || f.field) AS kind
    FROM fields f
    JOIN messages m ON f.schema_version IS NOT DISTINCT FROM m.schema_version
    LEFT JOIN declared d ON d.field = f.field
)
SELECT schema_version, field, role, count(*) AS n_messages,
       count(*) FILTER (kind IS NULL) AS n_missing,
       count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (
           role <> 'undeclared' AND kind <> 'NULL'
           AND CASE WHEN field IN ('schema_version', 'time_to_station')
                    THEN kind NOT LIKE '%BIGINT' ELSE kind <> 'VARCHAR' END
       ) AS n_wrong_type
FROM found
GROUP BY 1, 2, 3
