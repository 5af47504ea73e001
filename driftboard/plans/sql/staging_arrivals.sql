SELECT CASE WHEN json_type(doc, 'schema_version') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'schema_version' AS INT) END AS schema_version,
       doc ->> 'event_type' AS event_type,
       TRY_CAST(doc ->> 'event_ts' AS TIMESTAMPTZ)::TIMESTAMP AS event_ts,
       TRY_CAST(doc ->> 'ingested_at' AS TIMESTAMPTZ)::TIMESTAMP AS ingested_at,
       doc ->> 'id' AS source_prediction_id,
       doc ->> 'line_id' AS line_id,
       doc ->> 'line_name' AS line_name,
       doc ->> 'mode_name' AS mode_name,
       doc ->> 'vehicle_id' AS vehicle_id,
       doc ->> 'naptan_id' AS naptan_id,
       doc ->> 'station_name' AS station_name,
       doc ->> 'platform_name' AS platform_name,
       doc ->> 'direction' AS direction,
       doc ->> 'towards' AS towards,
       doc ->> 'current_location' AS current_location,
       doc ->> 'destination_name' AS destination_name,
       doc ->> 'destination_naptan_id' AS destination_naptan_id,
       CASE WHEN json_type(doc, 'time_to_station') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'time_to_station' AS INT) END AS time_to_station,
       TRY_CAST(doc ->> 'expected_arrival' AS TIMESTAMPTZ)::TIMESTAMP AS expected_arrival,
       TRY_CAST(doc ->> 'time_to_live' AS TIMESTAMPTZ)::TIMESTAMP AS time_to_live,
       loaded_at::TIMESTAMP AS loaded_at,
       md5(raw_json) AS row_fingerprint
FROM (SELECT *, TRY_CAST(raw_json AS JSON) AS doc FROM warehouse_raw)
