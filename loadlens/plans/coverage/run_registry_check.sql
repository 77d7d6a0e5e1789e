SELECT run_id, problem, cluster_id
FROM (
    UNPIVOT (
        SELECT run_id, cluster_id,
               engine NOT IN ('redis', 'valkey') AS bad_engine,
               duration_minutes NOT BETWEEN 1 AND 1440 AS bad_duration,
               shards NOT BETWEEN 1 AND 500 AS bad_shards,
               replicas NOT BETWEEN 0 AND 5 AS bad_replicas,
               task_count NOT BETWEEN 1 AND 100 AS bad_task_count,
               cluster_id NOT IN (SELECT cluster_id FROM member) AS no_members,
               EXISTS (FROM run o WHERE o.cluster_id = r.cluster_id AND o.run_id <> r.run_id
                       AND o.window_start < r.export_time
                       AND r.window_start < o.export_time) AS overlapping_window
        FROM run r
    ) ON COLUMNS(* EXCLUDE (run_id, cluster_id)) INTO NAME problem VALUE found
)
WHERE found
