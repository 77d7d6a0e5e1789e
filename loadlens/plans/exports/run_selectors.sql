WITH named AS (
    SELECT *, regexp_replace(cluster_id, '[;=\\]', '\\\0', 'g') AS id,
           'ClusterName=' || id || '-loadgen' AS by_cluster,
           by_cluster || ';ServiceName=' || id || '-loadgen' AS by_service
    FROM run
),
selector(run_id, artefact, namespace, dims_key) AS (
    SELECT run_id, 'cache_metrics', 'AWS/ElastiCache', 'ReplicationGroupId=' || id FROM named
    UNION ALL
    SELECT run_id, 'cache_metrics', 'AWS/ElastiCache',
           'CacheClusterId=' || regexp_replace(node, '[;=\\]', '\\\0', 'g')
    FROM run JOIN member USING (cluster_id)
    UNION ALL
    SELECT run_id, 'loadgen_metrics', 'AWS/ECS', by_service FROM named
    UNION ALL
    SELECT run_id, 'loadgen_metrics', 'ECS/ContainerInsights', unnest([by_cluster, by_service])
    FROM named
)
SELECT selector.*, window_start, export_time AS window_end FROM selector JOIN run USING (run_id)
