-- uses: good_statuses
SELECT * EXCLUDE (msg_offset, msg_ts),
       ingested_at::DATE AS "date", hour(ingested_at)::INT AS "hour"
FROM good_statuses
