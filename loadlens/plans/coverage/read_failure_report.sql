WITH sample_source AS (
    SELECT run_id, 'cache_metrics' AS source, namespace, dims
    FROM (SELECT DISTINCT namespace, dims, group_id FROM any_sample)
    JOIN run ON namespace = 'AWS/ElastiCache' AND group_id = cluster_id
    UNION
    SELECT run_id, 'cache_metrics', namespace, dims
    FROM (SELECT DISTINCT namespace, dims, node FROM any_sample)
    JOIN member USING (node) JOIN run USING (cluster_id)
    WHERE namespace = 'AWS/ElastiCache'
    UNION
    SELECT run_id, 'loadgen_metrics', namespace, dims
    FROM (SELECT DISTINCT namespace, dims, cluster_name, service_name FROM any_sample)
    JOIN run ON cluster_name = loadgen
    WHERE namespace = 'ECS/ContainerInsights' OR (namespace = 'AWS/ECS' AND service_name = loadgen)
),
record AS (
    SELECT run_id, source, ts, (metric_name <> '' AND isfinite(value)) IS NOT TRUE AS fails
    FROM sample_source JOIN any_sample USING (namespace, dims)
    UNION ALL
    SELECT run_id, artefact, ts, json_type(doc) IS DISTINCT FROM 'OBJECT'
    FROM log_artefact JOIN json_event USING (log_group)
    UNION ALL
    SELECT run_id, kind, ts, lookup NOT IN ('found', 'not_found')
    FROM run JOIN resource_snapshot USING (cluster_id) WHERE kind IN ('service', 'cache')
    UNION ALL
    SELECT run_id, 'deployments', make_timestamp(epoch_us(ts)), detail.event_name IS NULL
    FROM run JOIN start_rules USING (cluster_id)
    JOIN (SELECT DISTINCT * FROM lifecycle_events) ON list_contains(resources, service_arn)
)
SELECT run.run_id, sources.source, count(ts) AS records, count(ts) FILTER (fails) AS failed_records,
       min(ts) FILTER (fails) AS first_failed_at, max(ts) FILTER (fails) AS last_failed_at,
       CASE WHEN records = 0 THEN 'empty' WHEN failed_records = records THEN 'failed'
            WHEN failed_records > 0 THEN 'partial' ELSE 'clean' END AS status
FROM run CROSS JOIN unnest(['cache_metrics', 'loadgen_metrics', 'container_insights', 'elasticache',
                            'service', 'cache', 'deployments']) AS sources(source)
LEFT JOIN record ON record.run_id = run.run_id AND record.source = sources.source
                AND ts >= window_start AND ts < export_time
GROUP BY run.run_id, sources.source
