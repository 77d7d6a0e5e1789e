WITH datapoint AS (
    SELECT * EXCLUDE (stat, value),
           max(value) FILTER (stat = 'Average') AS average,
           max(value) FILTER (stat = 'Sum') AS total,
           max(value) FILTER (stat = 'Maximum') AS maximum,
           max(value) FILTER (stat = 'Minimum') AS minimum
    FROM good_record GROUP BY ALL
),
capacity AS (
    SELECT cluster_id, make_timestamp(epoch_us(export_time)) AS export_time,
           coalesce(limit_mb_per_s, 0) AS limit_mb_per_s, coalesce(limit_gbps, 10) AS limit_gbps
    FROM (FROM archive_runs
          QUALIFY record_id = max(record_id) OVER (PARTITION BY cluster_id, export_time))
    LEFT JOIN node_limits USING (node_type)
    WHERE node_type IS NOT NULL
),
charted AS (
    SELECT * EXCLUDE (bucket), bucket AS minute, round(total / nullif(average, 0)) AS n,
           if(n BETWEEN 1 AND 1e15, n, 1) AS weight,
           regexp_extract(dimensions, '=([^;]*)', 1) AS owner,
           CASE dimensions WHEN 'CacheClusterId=' || owner THEN 'node'
                           WHEN 'ClusterName=' || owner THEN 'cluster'
                           WHEN 'ClusterName=' || owner || ';ServiceName=' || owner THEN 'service'
           END AS series_level
    FROM datapoint LEFT JOIN capacity USING (cluster_id, export_time)
)
SELECT object_key, cluster_id, export_time, panel, line_name,
       time_bucket(to_seconds(greatest(period_s, 1)), minute, TIMESTAMP '1970-01-01') AS bucket,
       CASE formula
           WHEN 'average' THEN sum(average * weight) / sum(weight)
           WHEN 'minimum' THEN min(minimum)
           WHEN 'maximum' THEN max(maximum)
           WHEN 'sum' THEN sum(total)
           WHEN 'per_second' THEN sum(total) / period_s
           WHEN 'mib_per_s' THEN sum(total) / period_s / 1048576
           WHEN 'gbps' THEN sum(total) / period_s * 8 / 1e9
           WHEN 'share_pct'
               THEN 100 * sum(if(metric_name = metric_names[1], total, 0)) / nullif(sum(total), 0)
           WHEN 'limit_mb_per_s' THEN max(limit_mb_per_s)
           WHEN 'limit_gbps' THEN max(limit_gbps)
       END AS value
FROM charted JOIN dashboard_lines USING (namespace, series_level)
WHERE list_contains(metric_names, metric_name) AND period_s > 0 AND period_s % 60 = 0
  AND CASE WHEN formula IN ('sum', 'per_second', 'mib_per_s', 'gbps', 'share_pct') THEN total
           WHEN formula = 'average' THEN average
           WHEN formula = 'minimum' THEN minimum
           WHEN formula = 'maximum' THEN maximum
           WHEN formula IN ('limit_mb_per_s', 'limit_gbps') THEN limit_gbps
      END IS NOT NULL
GROUP BY object_key, cluster_id, export_time, panel, line_name, formula, period_s, bucket
