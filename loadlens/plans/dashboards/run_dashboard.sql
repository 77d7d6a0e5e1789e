WITH charted AS (
    SELECT 'node' AS series_level, *
    FROM run JOIN member USING (cluster_id) JOIN valid_sample USING (node)
    WHERE len(dims) = 1 AND ts >= window_start AND ts < export_time
    UNION ALL BY NAME
    SELECT if(len(dims) = 1, 'cluster', 'service') AS series_level, *
    FROM run JOIN valid_sample ON cluster_name = loadgen AND ts >= window_start AND ts < export_time
    WHERE len(dims) = 1 OR (len(dims) = 2 AND service_name = loadgen)
)
SELECT run_id, panel, line_name,
       time_bucket(to_seconds(greatest(period_s, 1)), ts, TIMESTAMP '1970-01-01') AS bucket,
       CASE formula
           WHEN 'average' THEN avg(value)
           WHEN 'minimum' THEN min(value)
           WHEN 'maximum' THEN max(value)
           WHEN 'sum' THEN sum(value)
           WHEN 'per_second' THEN sum(value) / period_s
           WHEN 'mib_per_s' THEN sum(value) / period_s / 1048576
           WHEN 'gbps' THEN sum(value) / period_s * 8 / 1e9
           WHEN 'share_pct'
               THEN 100 * sum(if(metric_name = metric_names[1], value, 0)) / nullif(sum(value), 0)
           WHEN 'limit_mb_per_s' THEN max(limit_mb_per_s)
           WHEN 'limit_gbps' THEN max(limit_gbps)
       END AS value
FROM charted JOIN dashboard_lines USING (namespace, series_level)
WHERE list_contains(metric_names, metric_name) AND period_s > 0
  AND formula IN ('average', 'minimum', 'maximum', 'sum', 'per_second', 'mib_per_s', 'gbps',
                  'share_pct', 'limit_mb_per_s', 'limit_gbps')
GROUP BY run_id, panel, line_name, formula, period_s, bucket
