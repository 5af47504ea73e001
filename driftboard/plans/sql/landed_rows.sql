SELECT * REPLACE (event_ts::TIMESTAMP AS event_ts, ingested_at::TIMESTAMP AS ingested_at)
FROM board_rows
