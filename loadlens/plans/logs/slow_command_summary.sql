SELECT run_id, node,
       translate(command, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS command,
       count(*) AS entries, sum(duration_us)::BIGINT AS total_us, max(duration_us) AS max_us,
       list_sort(list(duration_us))[ceil(0.95 * count(*))::BIGINT] AS p95_us,
       count(DISTINCT cache_key) AS distinct_keys
FROM run_event JOIN slow_entry USING (event_id) WHERE artefact = 'elasticache' GROUP BY 1, 2, 3
