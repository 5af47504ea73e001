-- uses: kept_rows
SELECT date_trunc('millisecond', max(event_ts)) - INTERVAL 2 MINUTE AS watermark
FROM kept_rows
