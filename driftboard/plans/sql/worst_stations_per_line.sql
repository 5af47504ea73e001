-- uses: measured_arrivals, station_directory
WITH stations AS (
    SELECT line_id, naptan_id, count(*) AS n_measured, sum(delay_s) / count(*) AS avg_delay_s
    FROM measured_arrivals GROUP BY 1, 2 HAVING count(*) >= 5
),
whole_lines AS (SELECT line_id, avg(delay_s) AS line_avg_delay_s FROM measured_arrivals GROUP BY 1)
SELECT line_id,
       (row_number() OVER (PARTITION BY line_id ORDER BY avg_delay_s DESC, naptan_id))::INT AS place,
       naptan_id, station_name, n_measured, avg_delay_s, line_avg_delay_s
FROM stations JOIN whole_lines USING (line_id) JOIN station_directory USING (naptan_id)
QUALIFY place <= 3
