SELECT cluster_id, namespace, metric_name, dimensions, unit, bucket, stat,
       first(value ORDER BY export_time DESC, value DESC) AS value,
       max(export_time) AS export_time, count(DISTINCT object_key) AS files
FROM good_record GROUP BY ALL
