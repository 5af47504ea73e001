-- uses: lowest_countdown
SELECT count(*) AS n_keys, min(lowest_tts) AS min_tts, avg(lowest_tts) AS avg_tts,
       quantile_cont(lowest_tts, 0.5) AS p50_tts, quantile_cont(lowest_tts, 0.99) AS p99_tts,
       max(lowest_tts) AS max_tts,
       count(*) FILTER (lowest_tts <= 60) / nullif(count(*), 0) AS completed_share
FROM lowest_countdown
