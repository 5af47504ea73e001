-- uses: arrival_records
SELECT schema_version, event_type, event_ts, ingested_at,
       doc ->> 'line_id' AS line_id,
       CASE WHEN json_type(doc, 'time_to_station') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'time_to_station' AS INT) END AS time_to_station,
       doc ->> 'id' AS id,
       doc ->> 'vehicle_id' AS vehicle_id,
       doc ->> 'naptan_id' AS naptan_id,
       doc ->> 'station_name' AS station_name,
       doc ->> 'line_name' AS line_name,
       doc ->> 'platform_name' AS platform_name,
       doc ->> 'current_location' AS current_location,
       doc ->> 'towards' AS towards,
       doc ->> 'expected_arrival' AS expected_arrival,
       doc ->> 'time_to_live' AS time_to_live,
       doc ->> 'mode_name' AS mode_name,
       doc ->> 'direction' AS direction,
       doc ->> 'destination_name' AS destination_name,
       doc ->> 'destination_naptan_id' AS destination_naptan_id,
       ingested_at::DATE AS "date", hour(ingested_at)::INT AS "hour"
FROM arrival_records
WHERE good
