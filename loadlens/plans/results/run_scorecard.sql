WITH overall AS (
    SELECT run_id, count(DISTINCT node) AS nodes, sum(value) FILTER (is_command) AS commands,
           sum(if(metric_name = 'CacheHits', value, 0)) AS hits,
           sum(if(metric_name = 'CacheMisses', value, 0)) AS misses,
           avg(value) FILTER (metric_name = 'CPUUtilization') AS avg_cpu_pct,
           max(value) FILTER (metric_name = 'DatabaseMemoryUsagePercentage') AS max_memory_pct,
           sum(value) FILTER (metric_name = 'Evictions') AS evictions
    FROM run_node_sample GROUP BY ALL
),
peak AS (
    SELECT run_id, max(commands) AS most_commands, max(egress) AS most_egress
    FROM (SELECT run_id, minute, sum(value) FILTER (is_command) AS commands,
                 sum(value) FILTER (metric_name = 'NetworkBytesOut') AS egress
          FROM run_node_sample GROUP BY ALL)
    GROUP BY ALL
)
SELECT run_id, coalesce(nodes, 0) AS nodes, commands, most_commands / 60 AS peak_ops_per_s,
       100 * hits / nullif(hits + misses, 0) AS hit_rate_pct, avg_cpu_pct, max_memory_pct,
       evictions, most_egress / 60 * 8 / 1e9 AS peak_egress_gbps
FROM runs LEFT JOIN overall USING (run_id) LEFT JOIN peak USING (run_id)
