-- uses: arrivals_batch
SELECT row_number() OVER (
           ORDER BY delay_s DESC, first_event_seen, line_id NULLS LAST, vehicle_id,
                    naptan_id NULLS LAST
       ) AS delay_rank,
       line_id, vehicle_id, naptan_id, first_event_seen, delay_s, line_name, mode_name
FROM arrivals_batch LEFT JOIN transit_lines USING (line_id)
WHERE completed AND delay_s > 300
