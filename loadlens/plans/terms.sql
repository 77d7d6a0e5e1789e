-- The terms that the statements of expected results share. Times are UTC, without a zone.
WITH RECURSIVE

-- Samples and series

sample_pairs AS (
    SELECT make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(ingested_at)) AS ingested_at,
           namespace, metric_name, value, coalesce(unit, 'None') AS unit,
           list_sort([{'key': e.key, 'value': coalesce(e.value, '')}
                      FOR e IN coalesce(map_entries(dimensions), [])]) AS dims
    FROM metric_samples
),
any_sample AS (
    SELECT *,
           date_trunc('minute', ts) AS minute,
           time_bucket(INTERVAL 5 MINUTE, ts) AS five_minutes,
           ingested_at > ts + INTERVAL 5 MINUTE AS late,
           coalesce(array_to_string([p.key FOR p IN dims], ','), '') AS dim_level,
           coalesce(array_to_string([p.key || '=' || p.value FOR p IN dims], ';'), '') AS label,
           coalesce(array_to_string([regexp_replace(p.key, '[;=\\]', '\\\0', 'g') || '=' ||
                                     regexp_replace(p.value, '[;=\\]', '\\\0', 'g')
                                     FOR p IN dims], ';'), '') AS dims_key,
           [p.value FOR p IN dims IF p.key = 'CacheClusterId'][1] AS node,
           [p.value FOR p IN dims IF p.key = 'ReplicationGroupId'][1] AS group_id,
           [p.value FOR p IN dims IF p.key = 'ClusterName'][1] AS cluster_name,
           [p.value FOR p IN dims IF p.key = 'ServiceName'][1] AS service_name,
           metric_name IN ('GetTypeCmds', 'SetTypeCmds', 'HashBasedCmds', 'ListBasedCmds',
                           'SetBasedCmds', 'SortedSetBasedCmds') AS is_command
    FROM sample_pairs
),
valid_sample AS (
    SELECT * FROM any_sample WHERE metric_name <> '' AND isfinite(value)
),
node_sample AS (
    SELECT * FROM valid_sample
    WHERE namespace = 'AWS/ElastiCache' AND len(dims) = 1 AND node IS NOT NULL
),

-- Runs

run AS (
    SELECT runs.* REPLACE (make_timestamp(epoch_us(export_time)) AS export_time,
                           make_timestamp(epoch_us(verify_time)) AS verify_time),
           make_timestamp(epoch_us(export_time))
               - to_minutes(greatest(coalesce(duration_minutes, 60), 1) + 5) AS window_start,
           cluster_id || '-loadgen' AS loadgen,
           struct_pack(shards, replicas, tls, task_count, task_cpu, thread_count, client_count,
                       request_depth, data_size, set_get_ratio, key_pattern) AS workload,
           node_limits.node_type IS NOT NULL AS limit_known,
           coalesce(limit_mb_per_s, 0) AS limit_mb_per_s,
           coalesce(limit_gbps, 10) AS limit_gbps
    FROM runs LEFT JOIN node_limits ON runs.node_type = node_limits.node_type
),
member AS (
    SELECT DISTINCT cluster_id, node
    FROM (SELECT cluster_id, unnest(member_clusters) AS node FROM group_members)
    WHERE node IS NOT NULL
),
run_node_sample AS (
    SELECT * FROM run JOIN member USING (cluster_id) JOIN node_sample USING (node)
    WHERE ts >= window_start AND ts < export_time
),
minute_rate AS (
    SELECT run_id, minute, sum(value) / 60 AS rate
    FROM run_node_sample WHERE is_command GROUP BY ALL HAVING sum(value) > 0
),
measured_run AS (
    SELECT * FROM run
    JOIN (SELECT run_id, median(rate) AS throughput FROM minute_rate GROUP BY ALL) USING (run_id)
),

-- Metric artefacts

series_owner AS (
    SELECT run_id, 'cache_metrics' AS artefact, namespace, dims
    FROM (SELECT DISTINCT namespace, dims, group_id FROM valid_sample)
    JOIN run ON namespace = 'AWS/ElastiCache' AND group_id = cluster_id
    UNION
    SELECT run_id, 'cache_metrics', namespace, dims
    FROM (SELECT DISTINCT namespace, dims, node FROM valid_sample)
    JOIN member USING (node) JOIN run USING (cluster_id)
    WHERE namespace = 'AWS/ElastiCache'
    UNION
    SELECT run_id, 'loadgen_metrics', namespace, dims
    FROM (SELECT DISTINCT namespace, dims, cluster_name, service_name FROM valid_sample)
    JOIN run ON cluster_name = loadgen
    WHERE namespace = 'ECS/ContainerInsights' OR (namespace = 'AWS/ECS' AND service_name = loadgen)
),
artefact_sample AS (
    SELECT * FROM run JOIN series_owner USING (run_id) JOIN valid_sample USING (namespace, dims)
    WHERE ts >= window_start AND ts < export_time
),
selector_match AS (
    SELECT DISTINCT selector_id, run_id, artefact, namespace, metric_name, dims,
           dims = wanted AS is_exact
    FROM (SELECT *, list_sort([{'key': e.key, 'value': coalesce(e.value, '')}
                               FOR e IN coalesce(map_entries(dimensions), [])]) AS wanted
          FROM selectors)
    JOIN run USING (run_id) JOIN valid_sample USING (namespace)
    WHERE ts >= window_start AND ts < export_time AND list_has_all(dims, wanted)
      AND (coalesce(len(metric_names), 0) = 0 OR list_contains(metric_names, metric_name))
),
artefact_record AS (
    UNPIVOT (
        SELECT run_id, artefact, strftime(minute, '%Y-%m-%dT%H:%M:%S+00:00') AS time_text,
               namespace, metric_name, unit, dims, label AS dimensions, avg(value) AS "Average",
               sum(value) AS "Sum", max(value) AS "Maximum", min(value) AS "Minimum"
        FROM artefact_sample GROUP BY ALL
    ) ON "Average", "Sum", "Maximum", "Minimum" INTO NAME stat VALUE value
),

-- Logs

log_event AS (
    SELECT event_id, epoch_ms(timestamp_ms) AS ts, epoch_ms(ingested_ms) AS ingested_at, log_group,
           coalesce(log_stream, '') AS log_stream, coalesce(message, '') AS message,
           count(*) AS deliveries
    FROM log_events GROUP BY ALL
),
log_artefact AS (
    SELECT run_id, node_type, window_start, export_time, artefact, log_groups[artefact] AS log_group
    FROM run, unnest(['loadgen', 'container_insights', 'elasticache',
                      'lambda_shutdown_scheduler']) AS names(artefact)
    WHERE log_groups[artefact] <> ''
),
run_event AS (
    SELECT *, '[' || replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '] ['
              || log_stream || '] ' || rtrim(message, chr(10)) AS line
    FROM log_artefact JOIN log_event USING (log_group)
    WHERE ts >= window_start AND ts < export_time
),
artefact_row AS (
    SELECT run_id, artefact, export_time, ingested_at FROM artefact_sample
    UNION ALL
    SELECT run_id, artefact, export_time, ingested_at FROM run_event
),
json_event AS (
    SELECT *, CASE WHEN json_valid(message) THEN message::JSON END AS doc FROM log_event
),
slow_entry AS (
    SELECT event_id, doc->>'CacheClusterId' AS node, doc->>'Command' AS command,
           CASE WHEN json_type(doc, 'Key') = 'VARCHAR' THEN doc->>'Key' END AS cache_key,
           try_cast(doc->>'DurationUs' AS BIGINT) AS duration_us
    FROM json_event
    WHERE json_type(doc, 'CacheClusterId') = 'VARCHAR' AND json_type(doc, 'Command') = 'VARCHAR'
      AND regexp_full_match(json_extract(doc, 'DurationUs')::VARCHAR, '[0-9]{1,15}')
),
run_progress AS (
    SELECT *, try_cast(regexp_extract(message, 'rate=(\d+)', 1) AS BIGINT) AS rate,
           try_cast(regexp_extract(message, 'latency_us=(\d+)', 1) AS BIGINT) AS latency_us
    FROM run_event
    WHERE artefact = 'loadgen' AND regexp_full_match(
        message, 'progress rate=\d{1,15} latency_us=\d{1,15} elapsed_s=\d{1,15}[\r\n]*')
),

-- Lifecycle

resource_snapshot AS (
    SELECT state_id, make_timestamp(epoch_us(ts)) AS ts, cluster_id, kind, lookup,
           coalesce(running_count, 0) AS running, coalesce(desired_count, 0) AS desired,
           coalesce(status, 'unknown') AS shown_status,
           NOT (lookup = 'not_found'
                OR (lookup = 'found' AND kind = 'service' AND running < 1)) AS live,
           CASE WHEN lookup = 'not_found' THEN if(kind = 'service', 'service_', '') || 'not_found'
                WHEN lookup <> 'found' THEN 'describe_failed: ' || coalesce(error, '')
                WHEN kind = 'cache' THEN 'status=' || shown_status
                ELSE format('running={} desired={} status={}', running, desired, shown_status)
           END AS detail
    FROM resource_states
),
deciding_snapshot AS (
    SELECT * FROM resource_snapshot
    QUALIFY state_id = max(state_id) OVER (PARTITION BY cluster_id, kind, ts)
),
start_event AS (
    SELECT event_id, cluster_id, make_timestamp(epoch_us(ts)) AS ts, count(*) AS deliveries,
           epoch_us(ingested_at) - epoch_us(ts) > 300000000 AS late,
           coalesce(duration_minutes, 60) AS duration,
           coalesce(verify_delay_minutes, coalesce(duration_minutes, 60) + 15) AS verify_delay
    FROM lifecycle_events JOIN start_rules ON list_contains(resources, service_arn)
    WHERE source = 'aws.ecs' AND detail_type = 'ECS Deployment State Change'
      AND detail.event_name = 'SERVICE_DEPLOYMENT_COMPLETED'
    GROUP BY ALL
),
screened_start AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.cluster_id ORDER BY e.ts, event_id) AS turn,
           CASE WHEN lookup = 'not_found' THEN 'service_not_found'
                WHEN lookup IS DISTINCT FROM 'found' THEN 'lookup_failed'
                WHEN running < 1 OR desired < 1 THEN 'not_running'
           END AS refusal
    FROM start_event e ASOF LEFT JOIN (FROM deciding_snapshot WHERE kind = 'service') s
      ON e.cluster_id = s.cluster_id AND e.ts >= s.ts
),
admission_step(cluster_id, turn, admitted, deadline, opener) AS (
    SELECT cluster_id, 0::BIGINT, false, NULL::TIMESTAMP, NULL::BIGINT FROM start_rules
    UNION ALL
    SELECT s.cluster_id, s.turn,
           refusal IS NULL AND (deadline > ts + INTERVAL 1 MINUTE) IS NOT TRUE AS counts,
           if(counts, date_trunc('minute', ts + to_minutes(duration)), deadline),
           if(counts AND (ts < deadline) IS NOT TRUE, event_id, opener)
    FROM admission_step d
    JOIN screened_start s ON s.cluster_id = d.cluster_id AND s.turn = d.turn + 1
),
derived_run AS (
    SELECT cluster_id, opener AS first_event_id, min(ts) AS started_at, count(*) AS starts,
           max(deadline) AS export_time,
           date_trunc('minute', max(ts + to_minutes(verify_delay))) AS verify_time, duration
    FROM admission_step JOIN screened_start USING (cluster_id, turn) WHERE admitted GROUP BY ALL
),

-- The archive

archive_key AS (
    SELECT *, regexp_extract(object_key, '(?s)^(.*)(\d{8}-\d{6})/(.*)/([^/]*)\.(csv|txt)$',
                             ['prefix', 'stamp', 'folder', 'name', 'extension']) AS part
    FROM export_archive
),
export_file AS (
    SELECT object_key, body, part.prefix AS prefix,
           try_strptime(part.stamp, '%Y%m%d-%H%M%S') AS export_time,
           CASE part.folder || '.' || part.extension
               WHEN 'metrics.csv'
                   THEN if(part.name LIKE '%-ecs', 'loadgen_metrics', 'cache_metrics')
               WHEN 'logs.txt' THEN 'loadgen'
               WHEN 'logs/container-insights.txt' THEN 'container_insights'
               WHEN 'logs/elasticache.txt' THEN 'elasticache'
               WHEN 'logs/lambda-shutdown-scheduler.txt' THEN 'lambda_shutdown_scheduler'
           END AS artefact,
           if(artefact = 'loadgen_metrics', left(part.name, -4), part.name) AS cluster_id
    FROM archive_key
    WHERE export_time IS NOT NULL AND artefact IS NOT NULL AND cluster_id <> ''
),
csv_record AS (
    SELECT * EXCLUDE (line),
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS field
    FROM (SELECT * EXCLUDE (body), unnest(regexp_split_to_array(body, '\r?\n')) AS line
          FROM export_file WHERE object_key LIKE '%.csv')
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
),
good_record AS (
    SELECT object_key, cluster_id, artefact, export_time, field[2] AS namespace,
           field[3] AS metric_name, field[7] AS dimensions, field[6] AS unit,
           try_strptime(field[1], '%Y-%m-%dT%H:%M:%S+00:00') AS bucket, field[4] AS stat,
           try_cast(field[5] AS DOUBLE) AS value
    FROM csv_record
    WHERE len(field) = 7 AND strftime(bucket, '%Y-%m-%dT%H:%M:%S+00:00') = field[1]
      AND stat IN ('Average', 'Sum', 'Maximum', 'Minimum')
      AND isfinite(value) AND regexp_full_match(field[5], '[0-9eE.+-]+')
)
