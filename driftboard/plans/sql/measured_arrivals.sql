-- uses: arrivals_batch
SELECT *
FROM arrivals_batch
WHERE completed AND line_id IS NOT NULL AND naptan_id IS NOT NULL AND delay_s IS NOT NULL
