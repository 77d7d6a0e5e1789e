WITH task_line AS (
    SELECT *, date_trunc('minute', ts) AS bucket,
           count(*) OVER (PARTITION BY run_id, log_stream, date_trunc('minute', ts)) AS task_lines
    FROM run_progress
),
client AS (
    SELECT run_id, bucket, count(DISTINCT log_stream) AS tasks,
           sum(rate / task_lines) AS client_ops,
           sum(rate::DOUBLE * latency_us) / nullif(sum(rate), 0) AS latency_us
    FROM task_line GROUP BY ALL
),
cache_side AS (
    SELECT run_id, minute AS bucket, sum(value) / 60 AS server_ops
    FROM run_node_sample WHERE metric_name IN ('GetTypeCmds', 'SetTypeCmds') GROUP BY ALL
)
SELECT run_id, bucket, coalesce(tasks, 0) AS tasks, client_ops, latency_us, server_ops,
       client_ops / nullif(server_ops, 0) AS ratio
FROM client FULL JOIN cache_side USING (run_id, bucket)
