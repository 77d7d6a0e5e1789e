WITH export AS (
    SELECT prefix, export_time, cluster_id, list(artefact) AS present,
           count(*) FILTER (NOT regexp_matches(body, '(?s)\n.'))::INT AS empty_files,
           count(*) FILTER (object_key LIKE '%.txt' AND regexp_matches(
               body, '(^|\n)Error fetching logs from '))::INT AS error_files,
           sum(strlen(body))::BIGINT AS total_bytes
    FROM export_file GROUP BY ALL
)
SELECT prefix, export_time, cluster_id, len(present)::INT AS files,
       coalesce(array_to_string(
           [name FOR name IN ['cache_metrics', 'container_insights', 'elasticache',
                              'lambda_shutdown_scheduler', 'loadgen', 'loadgen_metrics']
            IF NOT list_contains(present, name)], ','), '') AS missing,
       empty_files, error_files, total_bytes, files = 6 AND error_files = 0 AS is_complete
FROM export
