SELECT state_id, cluster_id, kind, ts, live AS is_running, detail
FROM resource_snapshot WHERE kind IN ('service', 'cache')
