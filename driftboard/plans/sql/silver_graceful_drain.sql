-- uses: arrivals_batch, final_watermark
SELECT line_id, vehicle_id, naptan_id, first_event_seen, last_event_seen, n_predictions,
       lowest_tts, completed, delay_s,
       last_event_seen + INTERVAL 10 MINUTE > (SELECT watermark FROM final_watermark)
           AS released_by_drain
FROM arrivals_batch
