SELECT run_id, five_minutes AS bucket,
       sum(if(metric_name = 'CacheHits', value, 0)) AS hits,
       sum(if(metric_name = 'CacheMisses', value, 0)) AS misses,
       100 * (hits / nullif(hits + misses, 0)) AS hit_rate_pct
FROM run_node_sample WHERE metric_name IN ('CacheHits', 'CacheMisses')
GROUP BY run_id, five_minutes
