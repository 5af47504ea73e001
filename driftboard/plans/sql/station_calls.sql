-- uses: arrivals_batch
SELECT line_id, vehicle_id, naptan_id, last_event_seen, delay_s,
       epoch(date_trunc('second', last_expected))::BIGINT AS called_at
FROM arrivals_batch
WHERE completed AND line_id IS NOT NULL AND naptan_id IS NOT NULL AND last_expected IS NOT NULL
