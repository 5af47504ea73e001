SELECT (row_number() OVER (ORDER BY count(*) DESC, id))::INT AS place, id, count(*) AS n_rows,
       count(DISTINCT naptan_id) AS n_stations, count(DISTINCT event_ts) AS n_event_times,
       count(DISTINCT vehicle_id) AS n_vehicles, count(DISTINCT platform_name) AS n_platforms
FROM board_rows
WHERE id IS NOT NULL
GROUP BY id
QUALIFY place <= 20
