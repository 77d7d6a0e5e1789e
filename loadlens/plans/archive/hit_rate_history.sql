WITH counted AS (
    SELECT 'live' AS origin, run_id::VARCHAR AS export_ref, cluster_id, export_time, metric_name,
           value
    FROM run_node_sample
    UNION ALL
    SELECT 'archive', object_key, cluster_id, export_time, metric_name, max(value)
    FROM good_record
    WHERE artefact = 'cache_metrics' AND namespace = 'AWS/ElastiCache' AND stat = 'Sum'
      AND regexp_full_match(dimensions, 'CacheClusterId=[^;]*')
    GROUP BY object_key, cluster_id, export_time, metric_name, dimensions, unit, bucket
)
SELECT origin, export_ref, cluster_id, export_time,
       sum(if(metric_name = 'CacheHits', value, 0)) AS hits,
       sum(if(metric_name = 'CacheMisses', value, 0)) AS misses,
       100 * hits / nullif(hits + misses, 0) AS hit_rate_pct
FROM counted WHERE metric_name IN ('CacheHits', 'CacheMisses')
GROUP BY origin, export_ref, cluster_id, export_time
