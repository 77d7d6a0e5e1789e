WITH average AS (
    SELECT node_type, workload, engine, engine_version, avg(throughput) AS ops
    FROM measured_run GROUP BY ALL
)
SELECT node_type, r.engine_version AS redis_version, v.engine_version AS valkey_version,
       count(*) AS workloads, geomean(v.ops / r.ops) AS speedup,
       min(v.ops / r.ops) AS min_ratio, max(v.ops / r.ops) AS max_ratio
FROM average r JOIN average v USING (node_type, workload)
WHERE r.engine = 'redis' AND v.engine = 'valkey'
GROUP BY node_type, redis_version, valkey_version
