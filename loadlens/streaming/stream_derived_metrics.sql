WITH total AS (
    SELECT run_id, five_minutes AS bucket, limit_gbps, sum(if(is_command, value, 0)) AS commands,
           sum(if(metric_name = 'CacheHits', value, 0)) AS hits,
           sum(if(metric_name = 'CacheMisses', value, 0)) AS misses,
           sum(if(metric_name = 'NetworkBytesIn', value, 0)) AS bytes_in,
           sum(if(metric_name = 'NetworkBytesOut', value, 0)) AS bytes_out
    FROM run_node_sample WHERE NOT late GROUP BY ALL
)
SELECT run_id, bucket, 100 * hits / nullif(hits + misses, 0) AS hit_rate_pct,
       commands / 300 AS ops_per_s,
       bytes_in / 300 / 1048576 AS in_mib_per_s, bytes_out / 300 / 1048576 AS out_mib_per_s,
       bytes_in / 300 * 8 / 1e9 AS in_gbps, bytes_out / 300 * 8 / 1e9 AS out_gbps,
       in_gbps > limit_gbps OR out_gbps > limit_gbps AS over_limit
FROM total
