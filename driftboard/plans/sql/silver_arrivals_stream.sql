-- uses: arrivals_batch, final_watermark
SELECT *, last_event_seen + INTERVAL 10 MINUTE AS session_end
FROM arrivals_batch
WHERE session_end <= (SELECT watermark FROM final_watermark)
