SELECT run_id, node, if(metric_name = 'NetworkBytesIn', 'in', 'out') AS direction,
       five_minutes AS bucket,
       sum(value) / 300 / 1024 / 1024 AS mib_per_s,
       sum(value) / 300 * 8 / 1000 / 1000 / 1000 AS gbps,
       limit_known,
       mib_per_s > nullif(limit_mb_per_s, 0) AS over_mb,
       gbps > limit_gbps AS over_gbps
FROM run_node_sample WHERE metric_name IN ('NetworkBytesIn', 'NetworkBytesOut')
GROUP BY run_id, node, metric_name, five_minutes, limit_known, limit_mb_per_s, limit_gbps
