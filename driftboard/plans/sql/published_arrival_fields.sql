-- uses: poll_elements
SELECT poll_id, item_no, item ->> 'lineId' AS msg_key, 1 AS schema_version,
       'arrival' AS event_type, item ->> 'timestamp' AS event_ts, polled_at AS ingested_at,
       item ->> 'lineId' AS line_id,
       CASE WHEN json_type(item, 'timeToStation') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> 'timeToStation' AS INT) END AS time_to_station,
       item ->> 'id' AS id,
       item ->> 'vehicleId' AS vehicle_id,
       item ->> 'naptanId' AS naptan_id,
       item ->> 'stationName' AS station_name,
       item ->> 'lineName' AS line_name,
       item ->> 'platformName' AS platform_name,
       item ->> 'currentLocation' AS current_location,
       item ->> 'towards' AS towards,
       item ->> 'expectedArrival' AS expected_arrival,
       item ->> 'timeToLive' AS time_to_live,
       item ->> 'modeName' AS mode_name,
       item ->> 'direction' AS direction,
       item ->> 'destinationName' AS destination_name,
       item ->> 'destinationNaptanId' AS destination_naptan_id
FROM poll_elements
WHERE source = 'arrivals' AND absent_key IS NULL
