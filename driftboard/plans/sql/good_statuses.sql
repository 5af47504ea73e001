-- uses: status_records
SELECT msg_offset, msg_ts, schema_version, event_type, event_ts, ingested_at,
       doc ->> 'line_id' AS line_id,
       CASE WHEN json_type(doc, 'status_severity') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'status_severity' AS INT) END AS status_severity,
       doc ->> 'status_severity_description' AS status_severity_description,
       doc ->> 'valid_from' AS valid_from,
       doc ->> 'valid_to' AS valid_to,
       doc ->> 'reason' AS reason
FROM status_records
WHERE good
