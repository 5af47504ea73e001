-- uses: directed_calls
WITH marked AS (
    SELECT *, coalesce(called_at - lag(called_at) OVER run > 900, true)::INT AS opens
    FROM directed_calls
    WINDOW run AS (PARTITION BY line_id, vehicle_id, direction ORDER BY called_at)
), numbered AS (
    SELECT *, sum(opens) OVER run AS journey
    FROM marked
    WINDOW run AS (PARTITION BY line_id, vehicle_id, direction ORDER BY called_at)
)
SELECT line_id, vehicle_id, direction,
       to_timestamp(min(called_at)) AS started_at, to_timestamp(max(called_at)) AS ended_at,
       first(naptan_id ORDER BY called_at, naptan_id) AS first_naptan_id,
       last(naptan_id ORDER BY called_at, naptan_id) AS last_naptan_id,
       count(*) AS n_calls, max(delay_s) AS worst_delay_s,
       max(called_at) - min(called_at) AS duration_s
FROM numbered
GROUP BY line_id, vehicle_id, direction, journey
