-- uses: arrival_records
SELECT msg_partition, event_type, count(*) AS n_records,
       count(*) / (SELECT count(*) FROM arrival_records) AS share
FROM arrival_records
GROUP BY 1, 2
