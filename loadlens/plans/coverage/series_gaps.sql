WITH reported AS (
    SELECT run_id, node, metric_name, minute, avg(value) AS mean FROM run_node_sample GROUP BY ALL
)
SELECT run_id, node, metric_name, minute + INTERVAL 1 MINUTE AS gap_start,
       lead(minute) OVER in_time AS gap_end,
       date_diff('minute', gap_start, gap_end)::INT AS missing_minutes,
       mean AS value_before, lead(mean) OVER in_time AS value_after
FROM reported
WINDOW in_time AS (PARTITION BY run_id, node, metric_name ORDER BY minute)
QUALIFY missing_minutes >= 1
