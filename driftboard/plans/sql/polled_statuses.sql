-- uses: poll_elements
SELECT poll_id, polled_at, line_id,
       CASE WHEN json_type(status, 'statusSeverity') LIKE '%BIGINT'
            THEN TRY_CAST(status ->> 'statusSeverity' AS INT) END AS status_severity,
       status ->> 'statusSeverityDescription' AS status_severity_description,
       status ->> '$.validityPeriods[0].validFrom' AS valid_from,
       status ->> '$.validityPeriods[0].validTo' AS valid_to,
       status ->> 'reason' AS reason
FROM (
    SELECT poll_id, polled_at, item ->> 'id' AS line_id,
           unnest(json_extract(item, '$.lineStatuses[*]')) AS status
    FROM poll_elements
    WHERE source = 'status' AND absent_key IS NULL
)
WHERE json_exists(status, 'statusSeverity')
