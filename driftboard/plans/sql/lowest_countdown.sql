SELECT line_id, vehicle_id, naptan_id, min(time_to_station) AS lowest_tts
FROM board_rows
WHERE vehicle_id <> '000'
GROUP BY 1, 2, 3
