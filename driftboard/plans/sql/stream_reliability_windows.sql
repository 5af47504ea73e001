-- uses: reliability_windows, final_watermark
SELECT *
FROM reliability_windows
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT watermark FROM final_watermark)
