-- uses: poll_bodies, poll_elements
WITH judged AS (
    SELECT source, poll_id, item_no,
           coalesce(absent_key, CASE WHEN source = 'status'
               AND len(json_extract(item, '$.lineStatuses[*].statusSeverity'))
                   < json_array_length(item, '$.lineStatuses') THEN 'statusSeverity' END)
               AS missing_key,
           (n_items - item_no - 1)::INT AS n_following
    FROM poll_elements
)
SELECT * FROM judged WHERE missing_key IS NOT NULL
UNION ALL
SELECT source, poll_id, -1, NULL, NULL FROM poll_bodies WHERE items IS NULL
