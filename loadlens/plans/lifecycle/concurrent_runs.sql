WITH active AS (
    SELECT *, unnest(range(window_start::DATE::TIMESTAMP, export_time, INTERVAL 1 DAY)) AS midnight
    FROM run
),
level AS (
    SELECT node_type, midnight, instant, count(*) AS day_runs,
           count(*) FILTER (window_start <= instant AND instant < export_time) AS runs_now,
           sum(shards * (replicas + 1))
               FILTER (window_start <= instant AND instant < export_time) AS nodes_now
    FROM (SELECT DISTINCT node_type, midnight, greatest(window_start, midnight) AS instant
          FROM active)
    JOIN active USING (node_type, midnight) GROUP BY ALL
)
SELECT node_type, midnight::DATE AS day, max(day_runs) AS active_runs, max(runs_now) AS peak_runs,
       first(instant ORDER BY runs_now DESC, instant) AS peak_at,
       max(nodes_now)::BIGINT AS peak_nodes
FROM level GROUP BY ALL
