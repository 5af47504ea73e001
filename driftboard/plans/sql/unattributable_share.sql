SELECT line_id, naptan_id, count(*) AS n_rows,
       count(*) FILTER (event_type = 'arrival' AND vehicle_id <> '000') AS n_kept,
       count(*) FILTER (vehicle_id = '000') AS n_unattributable,
       n_rows - n_kept - n_unattributable AS n_other,
       n_unattributable / n_rows AS unattributable_share,
       (SELECT count(*) FILTER (vehicle_id = '000') / count(*) FROM board_rows) AS overall_share
FROM board_rows
GROUP BY 1, 2
