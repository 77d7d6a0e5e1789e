SELECT DISTINCT run_id, artefact, namespace, metric_name, dims_key,
       CASE WHEN namespace = 'ECS/ContainerInsights' AND service_name = loadgen THEN 2
            WHEN namespace = 'AWS/ElastiCache' AND group_id = s.cluster_id
                 AND m.node IS NOT NULL THEN 2
            ELSE 1 END::BIGINT AS selectors
FROM artefact_sample s LEFT JOIN member m ON m.cluster_id = s.cluster_id AND m.node = s.node
