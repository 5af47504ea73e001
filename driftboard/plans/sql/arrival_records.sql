WITH texts AS (SELECT *, decode(msg_value) AS value_str FROM arrival_topic),
objects AS (
    SELECT *,
           CASE WHEN json_type(TRY_CAST(value_str AS JSON)) = 'OBJECT'
                THEN TRY_CAST(value_str AS JSON) END AS doc
    FROM texts
)
SELECT msg_partition, msg_offset, msg_ts::TIMESTAMP AS msg_ts, value_str, doc,
       CASE WHEN json_type(doc, 'schema_version') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'schema_version' AS INT) END AS schema_version,
       doc ->> 'event_type' AS event_type,
       TRY_CAST(doc ->> 'event_ts' AS TIMESTAMPTZ)::TIMESTAMP AS event_ts,
       TRY_CAST(doc ->> 'ingested_at' AS TIMESTAMPTZ)::TIMESTAMP AS ingested_at,
       event_type IS NOT NULL AND event_ts IS NOT NULL AS good
FROM objects
