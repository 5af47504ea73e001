-- uses: landed_rows
SELECT *, TRY_CAST(expected_arrival AS TIMESTAMPTZ)::TIMESTAMP AS expected
FROM landed_rows
WHERE event_type = 'arrival' AND vehicle_id <> '000'
