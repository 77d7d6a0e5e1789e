WITH point AS (
    SELECT run_id, runs.node_type, engine, shards, data_size,
           task_count * median(rate) AS ops, median(latency_us) AS latency_us
    FROM run_progress JOIN runs USING (run_id) WHERE rate > 0
    GROUP BY run_id, runs.node_type, engine, shards, data_size, task_count
)
SELECT own.*,
       max(peer.ops) AS best_ops,
       NOT bool_or(peer.ops > own.ops
                   OR (peer.ops = own.ops AND peer.latency_us < own.latency_us)) AS on_frontier
FROM point own JOIN point peer USING (node_type, engine, shards, data_size)
WHERE peer.latency_us <= own.latency_us
GROUP BY ALL
