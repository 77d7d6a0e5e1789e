WITH cache_side AS (
    SELECT run_id, minute, max(cpu) AS cache_cpu
    FROM (SELECT run_id, minute, node, avg(value) AS cpu FROM run_node_sample
          WHERE metric_name = 'CPUUtilization' GROUP BY ALL)
    GROUP BY ALL
),
load_side AS (
    SELECT run_id, minute, avg(value) AS loadgen_cpu FROM artefact_sample
    WHERE namespace = 'AWS/ECS' AND metric_name = 'CPUUtilization' AND len(dims) = 2 GROUP BY ALL
)
SELECT run_id, count(minute) AS minutes,
       count(*) FILTER (cache_cpu >= 90) AS cache_bound_minutes,
       count(*) FILTER (cache_cpu < 90 AND loadgen_cpu >= 90) AS loadgen_bound_minutes,
       CASE WHEN count(minute) = 0 THEN 'no_data'
            WHEN cache_bound_minutes >= count(minute) / 2 THEN 'cache'
            WHEN loadgen_bound_minutes >= count(minute) / 2 THEN 'loadgen'
            ELSE 'neither' END AS verdict
FROM runs LEFT JOIN (FROM cache_side JOIN load_side USING (run_id, minute)) USING (run_id)
GROUP BY run_id
