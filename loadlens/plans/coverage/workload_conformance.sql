WITH cache AS (
    SELECT run_id, count(DISTINCT node) AS nodes,
           max(value) FILTER (metric_name = 'CurrConnections') AS connections,
           sum(if(metric_name = 'SetTypeCmds', value, 0))
               / nullif(sum(value) FILTER (metric_name IN ('SetTypeCmds', 'GetTypeCmds')), 0)
               AS writes
    FROM run_node_sample GROUP BY ALL
),
load AS (
    SELECT run_id, max(value) AS tasks
    FROM run JOIN valid_sample ON cluster_name = loadgen AND ts >= window_start AND ts < export_time
    WHERE namespace = 'ECS/ContainerInsights' AND metric_name = 'RunningTaskCount' AND len(dims) = 1
    GROUP BY ALL
),
planned_run AS (
    SELECT *, try_cast(regexp_extract(set_get_ratio, '^(\d{1,9}):(\d{1,9})$', 1) AS DOUBLE) AS sets,
           try_cast(regexp_extract(set_get_ratio, '^(\d{1,9}):(\d{1,9})$', 2) AS DOUBLE) AS gets
    FROM runs LEFT JOIN cache USING (run_id) LEFT JOIN load USING (run_id)
)
SELECT *, observed / nullif(planned, 0) AS ratio
FROM (SELECT run_id,
             unnest(['nodes', 'tasks', 'connections', 'write_share']) AS setting,
             unnest([shards * (replicas::DOUBLE + 1), task_count,
                     task_count::DOUBLE * thread_count * client_count,
                     sets / nullif(sets + gets, 0)]) AS planned,
             unnest([nodes, tasks, connections, writes]) AS observed
      FROM planned_run)
